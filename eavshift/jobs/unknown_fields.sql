-- Matched users' attribute rows whose field id is null or missing from the dictionary.
SELECT DISTINCT a.legacy_id, a.fieldid, a.value, a.seq
FROM profile_attributes a
WHERE a.legacy_id IN (SELECT m.legacy_id FROM legacy_users m JOIN user_profiles p ON p.userid = m.profile_id)
  AND (a.fieldid IS NULL OR a.fieldid NOT IN (SELECT fieldid FROM profile_fields))
