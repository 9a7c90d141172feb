-- The ten legacy users with the most distinct attribute rows, and their share of all rows.
WITH d AS (SELECT DISTINCT * FROM profile_attributes),
per_user AS (SELECT legacy_id, count(*) AS attribute_rows FROM d WHERE legacy_id IS NOT NULL GROUP BY legacy_id)
SELECT CAST(rank AS INTEGER) AS rank, legacy_id, attribute_rows,
       attribute_rows / (SELECT count(*) FROM d) AS share
FROM (SELECT *, row_number() OVER (ORDER BY attribute_rows DESC, legacy_id ASC) AS rank FROM per_user)
WHERE rank <= 10
