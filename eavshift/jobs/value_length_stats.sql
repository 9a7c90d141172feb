-- Per name with values: how many, longest and mean length in code points, and blank ones.
WITH named AS (
  SELECT DISTINCT a.legacy_id, a.fieldid, a.value, a.seq, a.changed_at, f.attribute
  FROM profile_attributes a JOIN profile_fields f ON f.fieldid = a.fieldid
)
SELECT attribute, count(*) AS "values", max(length(value)) AS max_chars,
       avg(length(value)) AS mean_chars,
       count(*) FILTER (WHERE regexp_matches(value, '^\s*$')) AS empty_values
FROM named WHERE value IS NOT NULL
GROUP BY attribute
