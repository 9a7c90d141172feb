-- Stored values that would give way to a legacy value from before the profile's last update.
WITH stored AS (
  UNPIVOT (SELECT userid, trim(lastupdated, ' ') AS updated, biography, relationshipstatus, birthdate, gender, homeaddress,
                  location, title, homecountry, currentcountry FROM user_profiles)
  ON biography, relationshipstatus, birthdate, gender, homeaddress, location, title, homecountry, currentcountry
  INTO NAME column_name VALUE old_value
),
timed AS (
  SELECT *, CASE
    WHEN regexp_full_match(updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)')
      THEN try_cast(rtrim(replace(updated, 'T', ' '), 'Z') || '+00' AS TIMESTAMPTZ)
    WHEN regexp_full_match(updated, '[0-9]+') THEN to_timestamp(try_cast(updated AS BIGINT) / 1000.0) END AS lastupdated
  FROM stored
),
latest AS (
  SELECT m.profile_id, f.attribute, a.value, a.changed_at,
         row_number() OVER (PARTITION BY m.profile_id, f.attribute ORDER BY a.legacy_id DESC, a.seq DESC) AS place
  FROM legacy_users m JOIN profile_attributes a USING (legacy_id) JOIN profile_fields f USING (fieldid) WHERE a.value IS NOT NULL
)
SELECT userid, column_name, old_value, value AS new_value, changed_at, lastupdated
FROM timed JOIN latest ON profile_id = userid AND place = 1
  AND attribute = CASE WHEN column_name LIKE '%country' THEN 'country' ELSE column_name END
WHERE old_value <> value AND changed_at < lastupdated
