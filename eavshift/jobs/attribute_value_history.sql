-- Each legacy user's value history per name: every row with the sequence number of the next one.
WITH named AS (
  SELECT DISTINCT a.legacy_id, a.value, a.seq, a.changed_at, f.attribute
  FROM profile_attributes a JOIN profile_fields f ON f.fieldid = a.fieldid
  WHERE a.legacy_id IS NOT NULL
)
SELECT legacy_id, attribute, seq, value, changed_at, next_seq, next_seq IS NULL AS is_current
FROM (SELECT *, lead(seq) OVER (PARTITION BY legacy_id, attribute ORDER BY seq) AS next_seq FROM named)
