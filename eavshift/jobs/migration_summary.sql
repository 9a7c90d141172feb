-- One-row totals of a migration: mappings, matches, attribute rows decoded or rejected, profiles rewritten.
WITH maps AS (SELECT DISTINCT * FROM legacy_users),
matched AS (
  SELECT DISTINCT m.legacy_id, m.profile_id
  FROM legacy_users m JOIN user_profiles p ON p.userid = m.profile_id
),
attrs AS (
  SELECT a.*, f.fieldid IS NOT NULL AS decoded
  FROM (SELECT DISTINCT * FROM profile_attributes) a
  LEFT JOIN profile_fields f ON f.fieldid = a.fieldid
  WHERE a.legacy_id IN (SELECT legacy_id FROM matched)
)
SELECT (SELECT count(*) FROM maps) AS map_rows,
       (SELECT count(*) FROM maps WHERE profile_id IS NULL) AS null_targets,
       (SELECT count(*) FROM matched) AS matched,
       (SELECT count(DISTINCT profile_id) FROM matched) AS matched_profiles,
       (SELECT count(*) FROM attrs) AS attribute_rows,
       (SELECT count(*) FROM attrs WHERE decoded) AS decoded_rows,
       (SELECT count(*) FROM attrs WHERE NOT decoded) AS rejected_rows,
       (SELECT count(DISTINCT m.profile_id) FROM matched m
         WHERE m.legacy_id IN (SELECT legacy_id FROM attrs WHERE decoded)) AS rewritten,
       (SELECT count(*) FROM user_profiles) AS profiles
