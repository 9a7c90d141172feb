-- Profiles matched from two or more legacy ids, and the highest of them, whose values win.
SELECT m.profile_id, count(DISTINCT m.legacy_id) AS legacy_ids, max(m.legacy_id) AS winner
FROM (SELECT DISTINCT legacy_id, profile_id FROM legacy_users) m
JOIN user_profiles p ON p.userid = m.profile_id
GROUP BY m.profile_id
HAVING count(DISTINCT m.legacy_id) >= 2
