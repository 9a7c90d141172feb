-- Every distinct attribute row of each matched mapping's legacy user.
WITH matched AS (
  SELECT DISTINCT m.legacy_id, m.profile_id
  FROM legacy_users m JOIN user_profiles p ON p.userid = m.profile_id
)
SELECT DISTINCT m.profile_id, a.legacy_id, a.fieldid, a.value, a.seq
FROM matched m JOIN profile_attributes a ON a.legacy_id = m.legacy_id
