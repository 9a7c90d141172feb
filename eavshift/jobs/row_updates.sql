-- The whole record each decoded attribute row writes on its own: only its own attribute set.
WITH matched AS (
  SELECT DISTINCT m.legacy_id, m.profile_id
  FROM legacy_users m JOIN user_profiles p ON p.userid = m.profile_id
),
decoded AS (
  SELECT DISTINCT m.profile_id, a.legacy_id, a.seq, f.attribute, a.value
  FROM matched m
  JOIN profile_attributes a ON a.legacy_id = m.legacy_id
  JOIN profile_fields f ON f.fieldid = a.fieldid
)
SELECT d.seq,
       CASE WHEN d.attribute = 'biography' THEN d.value END AS biography,
       p.creationdate, p.lastupdated,
       CASE WHEN d.attribute = 'relationshipstatus' THEN d.value END AS relationshipstatus,
       p.username, CAST(NULL AS VARCHAR) AS hometown, p.firstname,
       CAST(NULL AS VARCHAR) AS timezone, CAST(NULL AS VARCHAR) AS currentcity,
       d.profile_id AS userid, p.lastname,
       CASE WHEN d.attribute = 'birthdate' THEN d.value END AS birthdate,
       CASE WHEN d.attribute = 'country' THEN d.value END AS homecountry,
       CASE WHEN d.attribute = 'title' THEN d.value END AS title,
       CASE WHEN d.attribute = 'country' THEN d.value END AS currentcountry,
       p.terms,
       CASE WHEN d.attribute = 'gender' THEN d.value END AS gender,
       CAST(NULL AS VARCHAR) AS imageurl,
       CASE WHEN d.attribute = 'homeaddress' THEN d.value END AS homeaddress,
       CASE WHEN d.attribute = 'location' THEN d.value END AS location
FROM decoded d JOIN user_profiles p ON p.userid = d.profile_id
