-- Per matched profile, the legacy id whose values take precedence and how many others it overrides.
SELECT m.profile_id, max(m.legacy_id) AS legacy_id, count(DISTINCT m.legacy_id) - 1 AS overridden
FROM legacy_users m JOIN user_profiles p ON p.userid = m.profile_id
GROUP BY m.profile_id
