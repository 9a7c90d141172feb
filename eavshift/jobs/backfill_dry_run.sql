-- The merge records a dry run of job 'profiles_merge_dryrun' would write, from mappings above its high key.
WITH matched AS (
  SELECT DISTINCT m.legacy_id, m.profile_id
  FROM legacy_users m JOIN user_profiles p ON p.userid = m.profile_id
  WHERE (SELECT max(high_key) FROM resume_marks WHERE job = 'profiles_merge_dryrun') IS NULL
     OR m.legacy_id > (SELECT max(high_key) FROM resume_marks WHERE job = 'profiles_merge_dryrun')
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
