-- Every column value the quarantining merge backfill would change, old and new, as text.
WITH records AS (
  WITH matched AS (
    SELECT DISTINCT m.legacy_id, m.profile_id
    FROM legacy_users m JOIN user_profiles p ON p.userid = m.profile_id
  ),
  decoded AS (
    SELECT DISTINCT m.profile_id, a.legacy_id, a.seq, f.attribute, a.value
    FROM matched m
    JOIN profile_attributes a ON a.legacy_id = m.legacy_id
    JOIN profile_fields f ON f.fieldid = a.fieldid
  ),
  ranked AS (
    SELECT *, row_number() OVER (PARTITION BY profile_id, attribute
                                 ORDER BY legacy_id DESC, seq DESC) AS rn
    FROM decoded WHERE value IS NOT NULL
  ),
  latest AS (
    SELECT profile_id,
           max(CASE WHEN attribute = 'biography' THEN value END) AS biography,
           max(CASE WHEN attribute = 'relationshipstatus' THEN value END) AS relationshipstatus,
           max(CASE WHEN attribute = 'birthdate' THEN value END) AS birthdate,
           max(CASE WHEN attribute = 'country' THEN value END) AS country,
           max(CASE WHEN attribute = 'title' THEN value END) AS title,
           max(CASE WHEN attribute = 'gender' THEN value END) AS gender,
           max(CASE WHEN attribute = 'homeaddress' THEN value END) AS homeaddress,
           max(CASE WHEN attribute = 'location' THEN value END) AS location
    FROM ranked WHERE rn = 1 GROUP BY profile_id
  ),
  rewritten AS (SELECT DISTINCT profile_id FROM decoded)
  SELECT coalesce(l.biography, p.biography) AS biography, p.creationdate, p.lastupdated,
         coalesce(l.relationshipstatus, p.relationshipstatus) AS relationshipstatus,
         p.username, CAST(NULL AS VARCHAR) AS hometown, p.firstname,
         CAST(NULL AS VARCHAR) AS timezone, CAST(NULL AS VARCHAR) AS currentcity, p.userid, p.lastname,
         coalesce(l.birthdate, p.birthdate) AS birthdate,
         coalesce(l.country, p.homecountry) AS homecountry,
         coalesce(l.title, p.title) AS title,
         coalesce(l.country, p.currentcountry) AS currentcountry,
         p.terms, coalesce(l.gender, p.gender) AS gender, CAST(NULL AS VARCHAR) AS imageurl,
         coalesce(l.homeaddress, p.homeaddress) AS homeaddress,
         coalesce(l.location, p.location) AS location
  FROM rewritten r
  JOIN user_profiles p ON p.userid = r.profile_id
  LEFT JOIN latest l ON l.profile_id = r.profile_id
)
SELECT n.userid, 'biography' AS column_name, CAST(o.biography AS VARCHAR) AS old_value, CAST(n.biography AS VARCHAR) AS new_value
FROM records n JOIN user_profiles o ON o.userid = n.userid WHERE o.biography IS DISTINCT FROM n.biography
UNION ALL
SELECT n.userid, 'creationdate' AS column_name, CAST(o.creationdate AS VARCHAR) AS old_value, CAST(n.creationdate AS VARCHAR) AS new_value
FROM records n JOIN user_profiles o ON o.userid = n.userid WHERE o.creationdate IS DISTINCT FROM n.creationdate
UNION ALL
SELECT n.userid, 'lastupdated' AS column_name, CAST(o.lastupdated AS VARCHAR) AS old_value, CAST(n.lastupdated AS VARCHAR) AS new_value
FROM records n JOIN user_profiles o ON o.userid = n.userid WHERE o.lastupdated IS DISTINCT FROM n.lastupdated
UNION ALL
SELECT n.userid, 'relationshipstatus' AS column_name, CAST(o.relationshipstatus AS VARCHAR) AS old_value, CAST(n.relationshipstatus AS VARCHAR) AS new_value
FROM records n JOIN user_profiles o ON o.userid = n.userid WHERE o.relationshipstatus IS DISTINCT FROM n.relationshipstatus
UNION ALL
SELECT n.userid, 'username' AS column_name, CAST(o.username AS VARCHAR) AS old_value, CAST(n.username AS VARCHAR) AS new_value
FROM records n JOIN user_profiles o ON o.userid = n.userid WHERE o.username IS DISTINCT FROM n.username
UNION ALL
SELECT n.userid, 'hometown' AS column_name, CAST(o.hometown AS VARCHAR) AS old_value, CAST(n.hometown AS VARCHAR) AS new_value
FROM records n JOIN user_profiles o ON o.userid = n.userid WHERE o.hometown IS DISTINCT FROM n.hometown
UNION ALL
SELECT n.userid, 'firstname' AS column_name, CAST(o.firstname AS VARCHAR) AS old_value, CAST(n.firstname AS VARCHAR) AS new_value
FROM records n JOIN user_profiles o ON o.userid = n.userid WHERE o.firstname IS DISTINCT FROM n.firstname
UNION ALL
SELECT n.userid, 'timezone' AS column_name, CAST(o.timezone AS VARCHAR) AS old_value, CAST(n.timezone AS VARCHAR) AS new_value
FROM records n JOIN user_profiles o ON o.userid = n.userid WHERE o.timezone IS DISTINCT FROM n.timezone
UNION ALL
SELECT n.userid, 'currentcity' AS column_name, CAST(o.currentcity AS VARCHAR) AS old_value, CAST(n.currentcity AS VARCHAR) AS new_value
FROM records n JOIN user_profiles o ON o.userid = n.userid WHERE o.currentcity IS DISTINCT FROM n.currentcity
UNION ALL
SELECT n.userid, 'userid' AS column_name, CAST(o.userid AS VARCHAR) AS old_value, CAST(n.userid AS VARCHAR) AS new_value
FROM records n JOIN user_profiles o ON o.userid = n.userid WHERE o.userid IS DISTINCT FROM n.userid
UNION ALL
SELECT n.userid, 'lastname' AS column_name, CAST(o.lastname AS VARCHAR) AS old_value, CAST(n.lastname AS VARCHAR) AS new_value
FROM records n JOIN user_profiles o ON o.userid = n.userid WHERE o.lastname IS DISTINCT FROM n.lastname
UNION ALL
SELECT n.userid, 'birthdate' AS column_name, CAST(o.birthdate AS VARCHAR) AS old_value, CAST(n.birthdate AS VARCHAR) AS new_value
FROM records n JOIN user_profiles o ON o.userid = n.userid WHERE o.birthdate IS DISTINCT FROM n.birthdate
UNION ALL
SELECT n.userid, 'homecountry' AS column_name, CAST(o.homecountry AS VARCHAR) AS old_value, CAST(n.homecountry AS VARCHAR) AS new_value
FROM records n JOIN user_profiles o ON o.userid = n.userid WHERE o.homecountry IS DISTINCT FROM n.homecountry
UNION ALL
SELECT n.userid, 'title' AS column_name, CAST(o.title AS VARCHAR) AS old_value, CAST(n.title AS VARCHAR) AS new_value
FROM records n JOIN user_profiles o ON o.userid = n.userid WHERE o.title IS DISTINCT FROM n.title
UNION ALL
SELECT n.userid, 'currentcountry' AS column_name, CAST(o.currentcountry AS VARCHAR) AS old_value, CAST(n.currentcountry AS VARCHAR) AS new_value
FROM records n JOIN user_profiles o ON o.userid = n.userid WHERE o.currentcountry IS DISTINCT FROM n.currentcountry
UNION ALL
SELECT n.userid, 'terms' AS column_name, CAST(o.terms AS VARCHAR) AS old_value, CAST(n.terms AS VARCHAR) AS new_value
FROM records n JOIN user_profiles o ON o.userid = n.userid WHERE o.terms IS DISTINCT FROM n.terms
UNION ALL
SELECT n.userid, 'gender' AS column_name, CAST(o.gender AS VARCHAR) AS old_value, CAST(n.gender AS VARCHAR) AS new_value
FROM records n JOIN user_profiles o ON o.userid = n.userid WHERE o.gender IS DISTINCT FROM n.gender
UNION ALL
SELECT n.userid, 'imageurl' AS column_name, CAST(o.imageurl AS VARCHAR) AS old_value, CAST(n.imageurl AS VARCHAR) AS new_value
FROM records n JOIN user_profiles o ON o.userid = n.userid WHERE o.imageurl IS DISTINCT FROM n.imageurl
UNION ALL
SELECT n.userid, 'homeaddress' AS column_name, CAST(o.homeaddress AS VARCHAR) AS old_value, CAST(n.homeaddress AS VARCHAR) AS new_value
FROM records n JOIN user_profiles o ON o.userid = n.userid WHERE o.homeaddress IS DISTINCT FROM n.homeaddress
UNION ALL
SELECT n.userid, 'location' AS column_name, CAST(o.location AS VARCHAR) AS old_value, CAST(n.location AS VARCHAR) AS new_value
FROM records n JOIN user_profiles o ON o.userid = n.userid WHERE o.location IS DISTINCT FROM n.location
