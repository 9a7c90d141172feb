-- The matched mappings once the whole ID-map feed has arrived.
SELECT DISTINCT m.legacy_id, m.profile_id
FROM legacy_users m JOIN user_profiles p ON p.userid = m.profile_id
