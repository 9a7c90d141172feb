-- Legacy users with attribute rows but no ID-map row, with their distinct row counts.
SELECT a.legacy_id, count(*) AS attribute_rows
FROM (SELECT DISTINCT * FROM profile_attributes) a
WHERE a.legacy_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM legacy_users m WHERE m.legacy_id = a.legacy_id)
GROUP BY a.legacy_id
