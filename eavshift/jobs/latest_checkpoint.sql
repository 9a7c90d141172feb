-- Per job, its ledger row with the highest batch id: the resume point.
SELECT DISTINCT job, batch_id, high_key, snapshot, recorded_at
FROM (SELECT *, max(batch_id) OVER (PARTITION BY job) AS top FROM resume_marks)
WHERE batch_id = top
