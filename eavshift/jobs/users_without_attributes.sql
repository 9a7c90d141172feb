-- Matched mappings whose legacy user has no attribute row at all.
SELECT DISTINCT m.legacy_id, m.profile_id
FROM legacy_users m JOIN user_profiles p ON p.userid = m.profile_id
WHERE NOT EXISTS (SELECT 1 FROM profile_attributes a WHERE a.legacy_id = m.legacy_id)
