-- Per rewritten profile, one map of every decoded name with a non-null value to its latest value.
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
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY profile_id, attribute ORDER BY legacy_id DESC, seq DESC) AS rn
                 FROM decoded WHERE value IS NOT NULL) WHERE rn = 1
)
SELECT d.profile_id,
       map_from_entries(coalesce(list((l.attribute, l.value)) FILTER (WHERE l.attribute IS NOT NULL), [])) AS attributes,
       CAST(count(l.attribute) AS INTEGER) AS names
FROM (SELECT DISTINCT profile_id FROM decoded) d
LEFT JOIN latest l ON l.profile_id = d.profile_id
GROUP BY d.profile_id
