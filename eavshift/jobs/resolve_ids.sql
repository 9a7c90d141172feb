-- Matched mappings: distinct (legacy_id, profile_id) pairs whose target profile exists.
SELECT DISTINCT m.legacy_id, m.profile_id
FROM legacy_users m JOIN user_profiles p ON p.userid = m.profile_id
