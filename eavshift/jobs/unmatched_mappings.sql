-- Distinct ID-map rows that reach no stored profile, with the reason.
SELECT DISTINCT m.legacy_id, m.profile_id, m.username,
       CASE WHEN m.profile_id IS NULL THEN 'null_target' ELSE 'no_profile' END AS reason
FROM legacy_users m
WHERE m.profile_id IS NULL OR m.profile_id NOT IN (SELECT userid FROM user_profiles)
