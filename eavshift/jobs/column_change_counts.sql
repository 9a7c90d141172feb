-- Per backfill mode and column, how many profiles change, gain a value or lose one.
WITH merged AS (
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
),
last_rows AS (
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
  last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY legacy_id DESC, seq DESC) AS rn
                   FROM decoded) WHERE rn = 1
  )
  SELECT CASE WHEN l.attribute = 'biography' THEN l.value END AS biography, p.creationdate, p.lastupdated,
         CASE WHEN l.attribute = 'relationshipstatus' THEN l.value END AS relationshipstatus,
         p.username, CAST(NULL AS VARCHAR) AS hometown, p.firstname,
         CAST(NULL AS VARCHAR) AS timezone, CAST(NULL AS VARCHAR) AS currentcity, p.userid, p.lastname,
         CASE WHEN l.attribute = 'birthdate' THEN l.value END AS birthdate,
         CASE WHEN l.attribute = 'country' THEN l.value END AS homecountry,
         CASE WHEN l.attribute = 'title' THEN l.value END AS title,
         CASE WHEN l.attribute = 'country' THEN l.value END AS currentcountry,
         p.terms, CASE WHEN l.attribute = 'gender' THEN l.value END AS gender, CAST(NULL AS VARCHAR) AS imageurl,
         CASE WHEN l.attribute = 'homeaddress' THEN l.value END AS homeaddress,
         CASE WHEN l.attribute = 'location' THEN l.value END AS location
  FROM last l JOIN user_profiles p ON p.userid = l.profile_id
),
records AS (SELECT 'merge' AS mode, * FROM merged UNION ALL SELECT 'last_row' AS mode, * FROM last_rows)
SELECT n.mode, 'biography' AS column_name,
       count(*) FILTER (WHERE o.biography IS DISTINCT FROM n.biography) AS changed,
       count(*) FILTER (WHERE o.biography IS NULL AND n.biography IS NOT NULL) AS filled,
       count(*) FILTER (WHERE o.biography IS NOT NULL AND n.biography IS NULL) AS erased
FROM records n JOIN user_profiles o ON o.userid = n.userid GROUP BY n.mode
UNION ALL
SELECT n.mode, 'creationdate' AS column_name,
       count(*) FILTER (WHERE o.creationdate IS DISTINCT FROM n.creationdate) AS changed,
       count(*) FILTER (WHERE o.creationdate IS NULL AND n.creationdate IS NOT NULL) AS filled,
       count(*) FILTER (WHERE o.creationdate IS NOT NULL AND n.creationdate IS NULL) AS erased
FROM records n JOIN user_profiles o ON o.userid = n.userid GROUP BY n.mode
UNION ALL
SELECT n.mode, 'lastupdated' AS column_name,
       count(*) FILTER (WHERE o.lastupdated IS DISTINCT FROM n.lastupdated) AS changed,
       count(*) FILTER (WHERE o.lastupdated IS NULL AND n.lastupdated IS NOT NULL) AS filled,
       count(*) FILTER (WHERE o.lastupdated IS NOT NULL AND n.lastupdated IS NULL) AS erased
FROM records n JOIN user_profiles o ON o.userid = n.userid GROUP BY n.mode
UNION ALL
SELECT n.mode, 'relationshipstatus' AS column_name,
       count(*) FILTER (WHERE o.relationshipstatus IS DISTINCT FROM n.relationshipstatus) AS changed,
       count(*) FILTER (WHERE o.relationshipstatus IS NULL AND n.relationshipstatus IS NOT NULL) AS filled,
       count(*) FILTER (WHERE o.relationshipstatus IS NOT NULL AND n.relationshipstatus IS NULL) AS erased
FROM records n JOIN user_profiles o ON o.userid = n.userid GROUP BY n.mode
UNION ALL
SELECT n.mode, 'username' AS column_name,
       count(*) FILTER (WHERE o.username IS DISTINCT FROM n.username) AS changed,
       count(*) FILTER (WHERE o.username IS NULL AND n.username IS NOT NULL) AS filled,
       count(*) FILTER (WHERE o.username IS NOT NULL AND n.username IS NULL) AS erased
FROM records n JOIN user_profiles o ON o.userid = n.userid GROUP BY n.mode
UNION ALL
SELECT n.mode, 'hometown' AS column_name,
       count(*) FILTER (WHERE o.hometown IS DISTINCT FROM n.hometown) AS changed,
       count(*) FILTER (WHERE o.hometown IS NULL AND n.hometown IS NOT NULL) AS filled,
       count(*) FILTER (WHERE o.hometown IS NOT NULL AND n.hometown IS NULL) AS erased
FROM records n JOIN user_profiles o ON o.userid = n.userid GROUP BY n.mode
UNION ALL
SELECT n.mode, 'firstname' AS column_name,
       count(*) FILTER (WHERE o.firstname IS DISTINCT FROM n.firstname) AS changed,
       count(*) FILTER (WHERE o.firstname IS NULL AND n.firstname IS NOT NULL) AS filled,
       count(*) FILTER (WHERE o.firstname IS NOT NULL AND n.firstname IS NULL) AS erased
FROM records n JOIN user_profiles o ON o.userid = n.userid GROUP BY n.mode
UNION ALL
SELECT n.mode, 'timezone' AS column_name,
       count(*) FILTER (WHERE o.timezone IS DISTINCT FROM n.timezone) AS changed,
       count(*) FILTER (WHERE o.timezone IS NULL AND n.timezone IS NOT NULL) AS filled,
       count(*) FILTER (WHERE o.timezone IS NOT NULL AND n.timezone IS NULL) AS erased
FROM records n JOIN user_profiles o ON o.userid = n.userid GROUP BY n.mode
UNION ALL
SELECT n.mode, 'currentcity' AS column_name,
       count(*) FILTER (WHERE o.currentcity IS DISTINCT FROM n.currentcity) AS changed,
       count(*) FILTER (WHERE o.currentcity IS NULL AND n.currentcity IS NOT NULL) AS filled,
       count(*) FILTER (WHERE o.currentcity IS NOT NULL AND n.currentcity IS NULL) AS erased
FROM records n JOIN user_profiles o ON o.userid = n.userid GROUP BY n.mode
UNION ALL
SELECT n.mode, 'userid' AS column_name,
       count(*) FILTER (WHERE o.userid IS DISTINCT FROM n.userid) AS changed,
       count(*) FILTER (WHERE o.userid IS NULL AND n.userid IS NOT NULL) AS filled,
       count(*) FILTER (WHERE o.userid IS NOT NULL AND n.userid IS NULL) AS erased
FROM records n JOIN user_profiles o ON o.userid = n.userid GROUP BY n.mode
UNION ALL
SELECT n.mode, 'lastname' AS column_name,
       count(*) FILTER (WHERE o.lastname IS DISTINCT FROM n.lastname) AS changed,
       count(*) FILTER (WHERE o.lastname IS NULL AND n.lastname IS NOT NULL) AS filled,
       count(*) FILTER (WHERE o.lastname IS NOT NULL AND n.lastname IS NULL) AS erased
FROM records n JOIN user_profiles o ON o.userid = n.userid GROUP BY n.mode
UNION ALL
SELECT n.mode, 'birthdate' AS column_name,
       count(*) FILTER (WHERE o.birthdate IS DISTINCT FROM n.birthdate) AS changed,
       count(*) FILTER (WHERE o.birthdate IS NULL AND n.birthdate IS NOT NULL) AS filled,
       count(*) FILTER (WHERE o.birthdate IS NOT NULL AND n.birthdate IS NULL) AS erased
FROM records n JOIN user_profiles o ON o.userid = n.userid GROUP BY n.mode
UNION ALL
SELECT n.mode, 'homecountry' AS column_name,
       count(*) FILTER (WHERE o.homecountry IS DISTINCT FROM n.homecountry) AS changed,
       count(*) FILTER (WHERE o.homecountry IS NULL AND n.homecountry IS NOT NULL) AS filled,
       count(*) FILTER (WHERE o.homecountry IS NOT NULL AND n.homecountry IS NULL) AS erased
FROM records n JOIN user_profiles o ON o.userid = n.userid GROUP BY n.mode
UNION ALL
SELECT n.mode, 'title' AS column_name,
       count(*) FILTER (WHERE o.title IS DISTINCT FROM n.title) AS changed,
       count(*) FILTER (WHERE o.title IS NULL AND n.title IS NOT NULL) AS filled,
       count(*) FILTER (WHERE o.title IS NOT NULL AND n.title IS NULL) AS erased
FROM records n JOIN user_profiles o ON o.userid = n.userid GROUP BY n.mode
UNION ALL
SELECT n.mode, 'currentcountry' AS column_name,
       count(*) FILTER (WHERE o.currentcountry IS DISTINCT FROM n.currentcountry) AS changed,
       count(*) FILTER (WHERE o.currentcountry IS NULL AND n.currentcountry IS NOT NULL) AS filled,
       count(*) FILTER (WHERE o.currentcountry IS NOT NULL AND n.currentcountry IS NULL) AS erased
FROM records n JOIN user_profiles o ON o.userid = n.userid GROUP BY n.mode
UNION ALL
SELECT n.mode, 'terms' AS column_name,
       count(*) FILTER (WHERE o.terms IS DISTINCT FROM n.terms) AS changed,
       count(*) FILTER (WHERE o.terms IS NULL AND n.terms IS NOT NULL) AS filled,
       count(*) FILTER (WHERE o.terms IS NOT NULL AND n.terms IS NULL) AS erased
FROM records n JOIN user_profiles o ON o.userid = n.userid GROUP BY n.mode
UNION ALL
SELECT n.mode, 'gender' AS column_name,
       count(*) FILTER (WHERE o.gender IS DISTINCT FROM n.gender) AS changed,
       count(*) FILTER (WHERE o.gender IS NULL AND n.gender IS NOT NULL) AS filled,
       count(*) FILTER (WHERE o.gender IS NOT NULL AND n.gender IS NULL) AS erased
FROM records n JOIN user_profiles o ON o.userid = n.userid GROUP BY n.mode
UNION ALL
SELECT n.mode, 'imageurl' AS column_name,
       count(*) FILTER (WHERE o.imageurl IS DISTINCT FROM n.imageurl) AS changed,
       count(*) FILTER (WHERE o.imageurl IS NULL AND n.imageurl IS NOT NULL) AS filled,
       count(*) FILTER (WHERE o.imageurl IS NOT NULL AND n.imageurl IS NULL) AS erased
FROM records n JOIN user_profiles o ON o.userid = n.userid GROUP BY n.mode
UNION ALL
SELECT n.mode, 'homeaddress' AS column_name,
       count(*) FILTER (WHERE o.homeaddress IS DISTINCT FROM n.homeaddress) AS changed,
       count(*) FILTER (WHERE o.homeaddress IS NULL AND n.homeaddress IS NOT NULL) AS filled,
       count(*) FILTER (WHERE o.homeaddress IS NOT NULL AND n.homeaddress IS NULL) AS erased
FROM records n JOIN user_profiles o ON o.userid = n.userid GROUP BY n.mode
UNION ALL
SELECT n.mode, 'location' AS column_name,
       count(*) FILTER (WHERE o.location IS DISTINCT FROM n.location) AS changed,
       count(*) FILTER (WHERE o.location IS NULL AND n.location IS NOT NULL) AS filled,
       count(*) FILTER (WHERE o.location IS NOT NULL AND n.location IS NULL) AS erased
FROM records n JOIN user_profiles o ON o.userid = n.userid GROUP BY n.mode
