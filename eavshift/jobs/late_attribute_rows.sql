-- Attribute changes stamped earlier than a change of the same user with a smaller sequence number.
WITH d AS (SELECT DISTINCT * FROM profile_attributes WHERE legacy_id IS NOT NULL),
scanned AS (
  SELECT legacy_id, seq, changed_at,
         max(changed_at) OVER (PARTITION BY legacy_id ORDER BY seq
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM d
)
SELECT legacy_id, seq, changed_at, prior_max,
       CAST(floor(epoch(prior_max) - epoch(changed_at)) AS BIGINT) AS lag_seconds
FROM scanned WHERE changed_at < prior_max
