-- Per profile and routed name, the non-null value of the decoded row with the highest (legacy_id, seq).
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
  SELECT *, row_number() OVER (PARTITION BY profile_id, attribute ORDER BY legacy_id DESC, seq DESC) AS rn
  FROM decoded WHERE value IS NOT NULL
),
latest AS (SELECT profile_id, attribute, value FROM ranked WHERE rn = 1)
SELECT d.profile_id,
       max(CASE WHEN l.attribute = 'biography' THEN l.value END) AS biography,
       max(CASE WHEN l.attribute = 'relationshipstatus' THEN l.value END) AS relationshipstatus,
       max(CASE WHEN l.attribute = 'birthdate' THEN l.value END) AS birthdate,
       max(CASE WHEN l.attribute = 'country' THEN l.value END) AS country,
       max(CASE WHEN l.attribute = 'title' THEN l.value END) AS title,
       max(CASE WHEN l.attribute = 'gender' THEN l.value END) AS gender,
       max(CASE WHEN l.attribute = 'homeaddress' THEN l.value END) AS homeaddress,
       max(CASE WHEN l.attribute = 'location' THEN l.value END) AS location
FROM (SELECT DISTINCT profile_id FROM decoded) d
LEFT JOIN latest l ON l.profile_id = d.profile_id
GROUP BY d.profile_id
