-- Progress per batch of 100 legacy ids: mappings seen, matches, running matches and the batch's high key.
WITH maps AS (SELECT DISTINCT *, floor(legacy_id / 100)::BIGINT AS batch_id FROM legacy_users),
matched AS (
  SELECT DISTINCT m.legacy_id, m.profile_id
  FROM legacy_users m JOIN user_profiles p ON p.userid = m.profile_id
),
per_batch AS (
  SELECT b.batch_id, b.high_key, b.mapped, coalesce(x.matched, 0) AS matched
  FROM (SELECT batch_id, max(legacy_id) AS high_key, count(*) AS mapped FROM maps GROUP BY batch_id) b
  LEFT JOIN (SELECT floor(legacy_id / 100)::BIGINT AS batch_id, count(*) AS matched FROM matched GROUP BY 1) x
    ON x.batch_id = b.batch_id
)
SELECT batch_id, high_key, mapped, matched,
       CAST(sum(matched) OVER (ORDER BY batch_id) AS BIGINT) AS running_matched
FROM per_batch
