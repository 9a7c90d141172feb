-- The number of stored profiles.
SELECT count(*) AS profiles FROM user_profiles
