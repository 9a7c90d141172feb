-- Each legacy user's current non-null value of every decoded name: the row with the highest seq.
WITH named AS (
  SELECT DISTINCT a.legacy_id, a.value, a.seq, a.changed_at, f.attribute
  FROM profile_attributes a JOIN profile_fields f ON f.fieldid = a.fieldid
  WHERE a.legacy_id IS NOT NULL AND a.value IS NOT NULL
)
SELECT legacy_id, attribute, value, seq, changed_at
FROM (SELECT *, row_number() OVER (PARTITION BY legacy_id, attribute ORDER BY seq DESC) AS rn FROM named)
WHERE rn = 1
