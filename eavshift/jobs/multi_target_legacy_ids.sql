-- Legacy ids mapped to two or more profile ids, and how many of those exist.
SELECT t.legacy_id, count(*) AS targets, count(p.userid) AS matched_targets
FROM (SELECT DISTINCT legacy_id, profile_id FROM legacy_users WHERE profile_id IS NOT NULL) t
LEFT JOIN user_profiles p ON p.userid = t.profile_id
GROUP BY t.legacy_id
HAVING count(*) >= 2
