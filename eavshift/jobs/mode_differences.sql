-- Rewritten profiles whose merge and last-row records differ, and in which columns.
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
per_profile AS (
  SELECT m.userid, list_sort(list_filter([
    CASE WHEN m.biography IS DISTINCT FROM l.biography THEN 'biography' END,
    CASE WHEN m.creationdate IS DISTINCT FROM l.creationdate THEN 'creationdate' END,
    CASE WHEN m.lastupdated IS DISTINCT FROM l.lastupdated THEN 'lastupdated' END,
    CASE WHEN m.relationshipstatus IS DISTINCT FROM l.relationshipstatus THEN 'relationshipstatus' END,
    CASE WHEN m.username IS DISTINCT FROM l.username THEN 'username' END,
    CASE WHEN m.hometown IS DISTINCT FROM l.hometown THEN 'hometown' END,
    CASE WHEN m.firstname IS DISTINCT FROM l.firstname THEN 'firstname' END,
    CASE WHEN m.timezone IS DISTINCT FROM l.timezone THEN 'timezone' END,
    CASE WHEN m.currentcity IS DISTINCT FROM l.currentcity THEN 'currentcity' END,
    CASE WHEN m.userid IS DISTINCT FROM l.userid THEN 'userid' END,
    CASE WHEN m.lastname IS DISTINCT FROM l.lastname THEN 'lastname' END,
    CASE WHEN m.birthdate IS DISTINCT FROM l.birthdate THEN 'birthdate' END,
    CASE WHEN m.homecountry IS DISTINCT FROM l.homecountry THEN 'homecountry' END,
    CASE WHEN m.title IS DISTINCT FROM l.title THEN 'title' END,
    CASE WHEN m.currentcountry IS DISTINCT FROM l.currentcountry THEN 'currentcountry' END,
    CASE WHEN m.terms IS DISTINCT FROM l.terms THEN 'terms' END,
    CASE WHEN m.gender IS DISTINCT FROM l.gender THEN 'gender' END,
    CASE WHEN m.imageurl IS DISTINCT FROM l.imageurl THEN 'imageurl' END,
    CASE WHEN m.homeaddress IS DISTINCT FROM l.homeaddress THEN 'homeaddress' END,
    CASE WHEN m.location IS DISTINCT FROM l.location THEN 'location' END
  ], lambda x: x IS NOT NULL)) AS columns
  FROM merged m JOIN last_rows l ON l.userid = m.userid
)
SELECT userid, columns, CAST(len(columns) AS INTEGER) AS differing FROM per_profile WHERE len(columns) > 0
