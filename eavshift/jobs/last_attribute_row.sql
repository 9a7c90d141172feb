-- Per profile, the decoded row with the highest (legacy_id, seq), whatever its value or name.
WITH matched AS (
  SELECT DISTINCT m.legacy_id, m.profile_id
  FROM legacy_users m JOIN user_profiles p ON p.userid = m.profile_id
),
decoded AS (
  SELECT DISTINCT m.profile_id, a.legacy_id, a.seq, f.attribute, a.value
  FROM matched m
  JOIN profile_attributes a ON a.legacy_id = m.legacy_id
  JOIN profile_fields f ON f.fieldid = a.fieldid
)
SELECT profile_id, legacy_id, seq, attribute, value
FROM (SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY legacy_id DESC, seq DESC) AS rn FROM decoded)
WHERE rn = 1
