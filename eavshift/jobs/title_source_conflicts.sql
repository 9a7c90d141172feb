-- Profiles whose latest titles from field 1 and field 5006 differ, and the later one.
WITH matched AS (
  SELECT DISTINCT m.legacy_id, m.profile_id
  FROM legacy_users m JOIN user_profiles p ON p.userid = m.profile_id
),
rows_ AS (
  SELECT DISTINCT m.profile_id, a.legacy_id, a.seq, a.fieldid, a.value
  FROM matched m JOIN profile_attributes a ON a.legacy_id = m.legacy_id
  WHERE a.fieldid IN (1, 5006) AND a.value IS NOT NULL
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY profile_id, fieldid ORDER BY legacy_id DESC, seq DESC) AS rn
                 FROM rows_) WHERE rn = 1
)
SELECT a.profile_id, a.value AS title_1, b.value AS title_5006,
       CASE WHEN (a.legacy_id, a.seq) > (b.legacy_id, b.seq) THEN a.value ELSE b.value END AS chosen
FROM latest a JOIN latest b ON a.profile_id = b.profile_id AND a.fieldid = 1 AND b.fieldid = 5006
WHERE a.value <> b.value
