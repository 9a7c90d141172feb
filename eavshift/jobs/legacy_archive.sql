-- Every distinct legacy row with what the merge made of it.
WITH pairs AS (
  SELECT DISTINCT m.legacy_id, m.profile_id FROM legacy_users m JOIN user_profiles p ON p.userid = m.profile_id
),
told AS (SELECT DISTINCT a.*, f.attribute FROM profile_attributes a LEFT JOIN profile_fields f USING (fieldid)),
used AS (
  SELECT seq FROM (
    SELECT t.seq, row_number() OVER (PARTITION BY profile_id, attribute ORDER BY t.legacy_id DESC, t.seq DESC) AS place
    FROM told t JOIN pairs USING (legacy_id) WHERE attribute IS NOT NULL AND value IS NOT NULL
  ) WHERE place = 1
)
SELECT legacy_id, fieldid, value, seq, changed_at, CASE
  WHEN legacy_id IS NULL THEN 'no_user'
  WHEN legacy_id NOT IN (SELECT legacy_id FROM pairs) THEN 'no_profile'
  WHEN attribute IS NULL THEN 'unknown_field'
  WHEN attribute NOT IN ('biography', 'relationshipstatus', 'birthdate', 'country', 'title', 'gender', 'homeaddress', 'location')
    THEN 'no_column'
  WHEN value IS NULL THEN 'null_value'
  WHEN seq IN (SELECT seq FROM used) THEN 'migrated'
  ELSE 'superseded' END AS outcome
FROM told
