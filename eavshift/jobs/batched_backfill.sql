-- The whole profile table after the merge, run in legacy-id batches, equal to one run.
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
SELECT CASE WHEN r.userid IS NULL THEN p.biography ELSE r.biography END AS biography, CASE WHEN r.userid IS NULL THEN p.creationdate ELSE r.creationdate END AS creationdate, CASE WHEN r.userid IS NULL THEN p.lastupdated ELSE r.lastupdated END AS lastupdated, CASE WHEN r.userid IS NULL THEN p.relationshipstatus ELSE r.relationshipstatus END AS relationshipstatus, CASE WHEN r.userid IS NULL THEN p.username ELSE r.username END AS username, CASE WHEN r.userid IS NULL THEN p.hometown ELSE r.hometown END AS hometown, CASE WHEN r.userid IS NULL THEN p.firstname ELSE r.firstname END AS firstname, CASE WHEN r.userid IS NULL THEN p.timezone ELSE r.timezone END AS timezone, CASE WHEN r.userid IS NULL THEN p.currentcity ELSE r.currentcity END AS currentcity, CASE WHEN r.userid IS NULL THEN p.userid ELSE r.userid END AS userid, CASE WHEN r.userid IS NULL THEN p.lastname ELSE r.lastname END AS lastname, CASE WHEN r.userid IS NULL THEN p.birthdate ELSE r.birthdate END AS birthdate, CASE WHEN r.userid IS NULL THEN p.homecountry ELSE r.homecountry END AS homecountry, CASE WHEN r.userid IS NULL THEN p.title ELSE r.title END AS title, CASE WHEN r.userid IS NULL THEN p.currentcountry ELSE r.currentcountry END AS currentcountry, CASE WHEN r.userid IS NULL THEN p.terms ELSE r.terms END AS terms, CASE WHEN r.userid IS NULL THEN p.gender ELSE r.gender END AS gender, CASE WHEN r.userid IS NULL THEN p.imageurl ELSE r.imageurl END AS imageurl, CASE WHEN r.userid IS NULL THEN p.homeaddress ELSE r.homeaddress END AS homeaddress, CASE WHEN r.userid IS NULL THEN p.location ELSE r.location END AS location
FROM user_profiles p LEFT JOIN records r ON r.userid = p.userid
