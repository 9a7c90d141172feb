-- Per profile and name, where legacy rows hold two or more distinct values, and the one merge keeps.
WITH matched AS (
  SELECT DISTINCT m.legacy_id, m.profile_id
  FROM legacy_users m JOIN user_profiles p ON p.userid = m.profile_id
),
decoded AS (
  SELECT DISTINCT m.profile_id, a.legacy_id, a.seq, f.attribute, a.value
  FROM matched m
  JOIN profile_attributes a ON a.legacy_id = m.legacy_id
  JOIN profile_fields f ON f.fieldid = a.fieldid
  WHERE a.value IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY profile_id, attribute ORDER BY legacy_id DESC, seq DESC) AS rn,
         count(DISTINCT value) OVER (PARTITION BY profile_id, attribute) AS distinct_values
  FROM decoded
)
SELECT profile_id, attribute, distinct_values, value AS chosen
FROM ranked WHERE rn = 1 AND distinct_values >= 2
