-- Key and required-column checks on the profile table.
SELECT count(*) AS profiles,
       count(*) FILTER (WHERE userid IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT userid FROM user_profiles WHERE userid IS NOT NULL
                              GROUP BY userid HAVING count(*) > 1)) AS repeated_keys,
       count(*) FILTER (WHERE creationdate IS NULL OR lastupdated IS NULL OR username IS NULL OR terms IS NULL)
         AS null_required
FROM user_profiles
