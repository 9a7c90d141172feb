-- Matched users' attribute rows named through the field dictionary; undecodable rows left out.
WITH matched AS (
  SELECT DISTINCT m.legacy_id, m.profile_id
  FROM legacy_users m JOIN user_profiles p ON p.userid = m.profile_id
)
SELECT DISTINCT m.profile_id, a.legacy_id, a.seq, f.attribute, a.value
FROM matched m
JOIN profile_attributes a ON a.legacy_id = m.legacy_id
JOIN profile_fields f ON f.fieldid = a.fieldid
