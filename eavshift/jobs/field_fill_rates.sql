-- Per dictionary name: decoded rows, null values, and legacy users holding a value.
WITH named AS (
  SELECT DISTINCT a.legacy_id, a.fieldid, a.value, a.seq, a.changed_at, f.attribute
  FROM profile_attributes a JOIN profile_fields f ON f.fieldid = a.fieldid
)
SELECT n.attribute,
       count(r.attribute) AS rows_total,
       count(r.attribute) - count(r.value) AS null_values,
       count(DISTINCT CASE WHEN r.value IS NOT NULL THEN r.legacy_id END) AS users
FROM (SELECT DISTINCT attribute FROM profile_fields) n
LEFT JOIN named r ON r.attribute = n.attribute
GROUP BY n.attribute
