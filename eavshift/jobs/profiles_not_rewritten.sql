-- Stored profiles the quarantining backfill leaves untouched, with the reason.
WITH matched AS (
  SELECT DISTINCT m.legacy_id, m.profile_id
  FROM legacy_users m JOIN user_profiles p ON p.userid = m.profile_id
),
per_profile AS (
  SELECT m.profile_id,
         bool_or(a.legacy_id IS NOT NULL) AS has_rows,
         bool_or(f.fieldid IS NOT NULL) AS has_decoded
  FROM matched m
  LEFT JOIN profile_attributes a ON a.legacy_id = m.legacy_id
  LEFT JOIN profile_fields f ON f.fieldid = a.fieldid
  GROUP BY m.profile_id
)
SELECT p.userid,
       CASE WHEN x.profile_id IS NULL THEN 'no_mapping'
            WHEN NOT x.has_rows THEN 'no_attributes'
            ELSE 'only_rejected_rows' END AS reason
FROM user_profiles p LEFT JOIN per_profile x ON x.profile_id = p.userid
WHERE x.profile_id IS NULL OR NOT x.has_decoded
