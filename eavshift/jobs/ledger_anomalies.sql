-- Per job in the progress ledger: retried commits, gaps, non-growing high keys and batches without snapshots.
WITH per_batch AS (
  SELECT job, batch_id, max(high_key) AS high_key, bool_and(snapshot IS NULL) AS no_snapshot
  FROM resume_marks GROUP BY job, batch_id
),
stepped AS (
  SELECT *, lag(high_key) OVER (PARTITION BY job ORDER BY batch_id) AS prev_high FROM per_batch
)
SELECT s.job,
       (SELECT count(*) FROM resume_marks r WHERE r.job = s.job) AS "rows",
       count(*) AS batches,
       (SELECT count(*) FROM resume_marks r WHERE r.job = s.job)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM resume_marks r WHERE r.job = s.job)) AS repeated,
       max(batch_id) + 1 - count(*) FILTER (WHERE batch_id BETWEEN 0 AND max_id) AS gaps,
       count(*) FILTER (WHERE prev_high IS NOT NULL AND high_key <= prev_high) AS not_growing,
       count(*) FILTER (WHERE no_snapshot) AS no_snapshot
FROM (SELECT *, max(batch_id) OVER (PARTITION BY job) AS max_id FROM stepped) s
GROUP BY s.job
