-- The six ID-map checks and how many rows fail each.
WITH d AS (SELECT DISTINCT * FROM legacy_users),
pairs AS (SELECT DISTINCT legacy_id, profile_id FROM legacy_users WHERE profile_id IS NOT NULL)
SELECT 'repeated_row' AS check_name,
       (SELECT count(*) FROM (SELECT legacy_id, profile_id, username FROM legacy_users GROUP BY ALL HAVING count(*) > 1)) AS "rows"
UNION ALL SELECT 'null_target', (SELECT count(*) FROM d WHERE profile_id IS NULL)
UNION ALL SELECT 'no_profile', (SELECT count(*) FROM d WHERE profile_id IS NOT NULL
                                AND profile_id NOT IN (SELECT userid FROM user_profiles))
UNION ALL SELECT 'not_lower_case', (SELECT count(*) FROM d WHERE profile_id <> lower(profile_id))
UNION ALL SELECT 'shared_target', (SELECT count(*) FROM (SELECT profile_id FROM pairs GROUP BY profile_id
                                                         HAVING count(DISTINCT legacy_id) >= 2))
UNION ALL SELECT 'multi_target', (SELECT count(*) FROM (SELECT legacy_id FROM pairs GROUP BY legacy_id
                                                        HAVING count(DISTINCT profile_id) >= 2))
