-- Per matched mapping: its legacy user's distinct attribute rows, those decoded, and whether it writes.
WITH matched AS (
  SELECT DISTINCT m.legacy_id, m.profile_id
  FROM legacy_users m JOIN user_profiles p ON p.userid = m.profile_id
),
per_user AS (
  SELECT a.legacy_id, count(*) AS attribute_rows, count(f.fieldid) AS decoded_rows
  FROM (SELECT DISTINCT * FROM profile_attributes) a
  LEFT JOIN profile_fields f ON f.fieldid = a.fieldid
  GROUP BY a.legacy_id
)
SELECT m.legacy_id, m.profile_id, coalesce(u.attribute_rows, 0) AS attribute_rows,
       coalesce(u.decoded_rows, 0) AS decoded_rows, coalesce(u.decoded_rows, 0) > 0 AS written
FROM matched m LEFT JOIN per_user u ON u.legacy_id = m.legacy_id
