-- ID-map rows that miss their profile only through case or surrounding white space, with the one key they fit.
WITH missed AS (
  SELECT DISTINCT legacy_id, profile_id FROM legacy_users
  WHERE profile_id IS NOT NULL AND profile_id NOT IN (SELECT userid FROM user_profiles)
),
candidates AS (
  SELECT m.legacy_id, m.profile_id, p.userid
  FROM missed m JOIN user_profiles p
    ON lower(regexp_replace(p.userid, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(m.profile_id, '^\s+|\s+$', '', 'g'))
)
SELECT legacy_id, profile_id, min(userid) AS userid
FROM candidates GROUP BY legacy_id, profile_id HAVING count(*) = 1
