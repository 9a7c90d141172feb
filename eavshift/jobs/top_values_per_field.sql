-- Per name, the five most frequent non-null values, ties by value in byte order.
WITH named AS (
  SELECT DISTINCT a.legacy_id, a.fieldid, a.value, a.seq, a.changed_at, f.attribute
  FROM profile_attributes a JOIN profile_fields f ON f.fieldid = a.fieldid
),
counted AS (
  SELECT attribute, value, count(*) AS "rows" FROM named WHERE value IS NOT NULL GROUP BY attribute, value
)
SELECT attribute, CAST(rank AS INTEGER) AS rank, value, "rows"
FROM (SELECT *, row_number() OVER (PARTITION BY attribute ORDER BY "rows" DESC, value ASC) AS rank FROM counted)
WHERE rank <= 5
