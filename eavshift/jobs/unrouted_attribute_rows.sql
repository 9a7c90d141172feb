-- Per decoded name that fills no profile column: matched rows dropped, rows with a value, profiles touched.
WITH matched AS (
  SELECT DISTINCT m.legacy_id, m.profile_id
  FROM legacy_users m JOIN user_profiles p ON p.userid = m.profile_id
),
decoded AS (
  SELECT DISTINCT m.profile_id, a.legacy_id, a.seq, f.attribute, a.value
  FROM matched m
  JOIN profile_attributes a ON a.legacy_id = m.legacy_id
  JOIN profile_fields f ON f.fieldid = a.fieldid
)
SELECT attribute, count(*) AS "rows", count(value) AS rows_with_value, count(DISTINCT profile_id) AS profiles
FROM decoded
WHERE attribute NOT IN ('biography', 'relationshipstatus', 'birthdate', 'country', 'title', 'gender',
                        'homeaddress', 'location')
GROUP BY attribute
