-- Per rewritten profile, its filled columns before and after, and those gained or lost.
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
SELECT n.userid,
  CAST(CAST(o.biography IS NOT NULL AS INTEGER) + CAST(o.creationdate IS NOT NULL AS INTEGER) + CAST(o.lastupdated IS NOT NULL AS INTEGER) + CAST(o.relationshipstatus IS NOT NULL AS INTEGER) + CAST(o.username IS NOT NULL AS INTEGER) + CAST(o.hometown IS NOT NULL AS INTEGER) + CAST(o.firstname IS NOT NULL AS INTEGER) + CAST(o.timezone IS NOT NULL AS INTEGER) + CAST(o.currentcity IS NOT NULL AS INTEGER) + CAST(o.userid IS NOT NULL AS INTEGER) + CAST(o.lastname IS NOT NULL AS INTEGER) + CAST(o.birthdate IS NOT NULL AS INTEGER) + CAST(o.homecountry IS NOT NULL AS INTEGER) + CAST(o.title IS NOT NULL AS INTEGER) + CAST(o.currentcountry IS NOT NULL AS INTEGER) + CAST(o.terms IS NOT NULL AS INTEGER) + CAST(o.gender IS NOT NULL AS INTEGER) + CAST(o.imageurl IS NOT NULL AS INTEGER) + CAST(o.homeaddress IS NOT NULL AS INTEGER) + CAST(o.location IS NOT NULL AS INTEGER) AS INTEGER) AS before,
  CAST(CAST(n.biography IS NOT NULL AS INTEGER) + CAST(n.creationdate IS NOT NULL AS INTEGER) + CAST(n.lastupdated IS NOT NULL AS INTEGER) + CAST(n.relationshipstatus IS NOT NULL AS INTEGER) + CAST(n.username IS NOT NULL AS INTEGER) + CAST(n.hometown IS NOT NULL AS INTEGER) + CAST(n.firstname IS NOT NULL AS INTEGER) + CAST(n.timezone IS NOT NULL AS INTEGER) + CAST(n.currentcity IS NOT NULL AS INTEGER) + CAST(n.userid IS NOT NULL AS INTEGER) + CAST(n.lastname IS NOT NULL AS INTEGER) + CAST(n.birthdate IS NOT NULL AS INTEGER) + CAST(n.homecountry IS NOT NULL AS INTEGER) + CAST(n.title IS NOT NULL AS INTEGER) + CAST(n.currentcountry IS NOT NULL AS INTEGER) + CAST(n.terms IS NOT NULL AS INTEGER) + CAST(n.gender IS NOT NULL AS INTEGER) + CAST(n.imageurl IS NOT NULL AS INTEGER) + CAST(n.homeaddress IS NOT NULL AS INTEGER) + CAST(n.location IS NOT NULL AS INTEGER) AS INTEGER) AS after,
  CAST(CAST(o.biography IS NULL AND n.biography IS NOT NULL AS INTEGER) + CAST(o.creationdate IS NULL AND n.creationdate IS NOT NULL AS INTEGER) + CAST(o.lastupdated IS NULL AND n.lastupdated IS NOT NULL AS INTEGER) + CAST(o.relationshipstatus IS NULL AND n.relationshipstatus IS NOT NULL AS INTEGER) + CAST(o.username IS NULL AND n.username IS NOT NULL AS INTEGER) + CAST(o.hometown IS NULL AND n.hometown IS NOT NULL AS INTEGER) + CAST(o.firstname IS NULL AND n.firstname IS NOT NULL AS INTEGER) + CAST(o.timezone IS NULL AND n.timezone IS NOT NULL AS INTEGER) + CAST(o.currentcity IS NULL AND n.currentcity IS NOT NULL AS INTEGER) + CAST(o.userid IS NULL AND n.userid IS NOT NULL AS INTEGER) + CAST(o.lastname IS NULL AND n.lastname IS NOT NULL AS INTEGER) + CAST(o.birthdate IS NULL AND n.birthdate IS NOT NULL AS INTEGER) + CAST(o.homecountry IS NULL AND n.homecountry IS NOT NULL AS INTEGER) + CAST(o.title IS NULL AND n.title IS NOT NULL AS INTEGER) + CAST(o.currentcountry IS NULL AND n.currentcountry IS NOT NULL AS INTEGER) + CAST(o.terms IS NULL AND n.terms IS NOT NULL AS INTEGER) + CAST(o.gender IS NULL AND n.gender IS NOT NULL AS INTEGER) + CAST(o.imageurl IS NULL AND n.imageurl IS NOT NULL AS INTEGER) + CAST(o.homeaddress IS NULL AND n.homeaddress IS NOT NULL AS INTEGER) + CAST(o.location IS NULL AND n.location IS NOT NULL AS INTEGER) AS INTEGER) AS gained,
  CAST(CAST(o.biography IS NOT NULL AND n.biography IS NULL AS INTEGER) + CAST(o.creationdate IS NOT NULL AND n.creationdate IS NULL AS INTEGER) + CAST(o.lastupdated IS NOT NULL AND n.lastupdated IS NULL AS INTEGER) + CAST(o.relationshipstatus IS NOT NULL AND n.relationshipstatus IS NULL AS INTEGER) + CAST(o.username IS NOT NULL AND n.username IS NULL AS INTEGER) + CAST(o.hometown IS NOT NULL AND n.hometown IS NULL AS INTEGER) + CAST(o.firstname IS NOT NULL AND n.firstname IS NULL AS INTEGER) + CAST(o.timezone IS NOT NULL AND n.timezone IS NULL AS INTEGER) + CAST(o.currentcity IS NOT NULL AND n.currentcity IS NULL AS INTEGER) + CAST(o.userid IS NOT NULL AND n.userid IS NULL AS INTEGER) + CAST(o.lastname IS NOT NULL AND n.lastname IS NULL AS INTEGER) + CAST(o.birthdate IS NOT NULL AND n.birthdate IS NULL AS INTEGER) + CAST(o.homecountry IS NOT NULL AND n.homecountry IS NULL AS INTEGER) + CAST(o.title IS NOT NULL AND n.title IS NULL AS INTEGER) + CAST(o.currentcountry IS NOT NULL AND n.currentcountry IS NULL AS INTEGER) + CAST(o.terms IS NOT NULL AND n.terms IS NULL AS INTEGER) + CAST(o.gender IS NOT NULL AND n.gender IS NULL AS INTEGER) + CAST(o.imageurl IS NOT NULL AND n.imageurl IS NULL AS INTEGER) + CAST(o.homeaddress IS NOT NULL AND n.homeaddress IS NULL AS INTEGER) + CAST(o.location IS NOT NULL AND n.location IS NULL AS INTEGER) AS INTEGER) AS lost
FROM records n JOIN user_profiles o ON o.userid = n.userid
