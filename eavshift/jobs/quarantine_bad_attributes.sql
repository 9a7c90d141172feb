-- Distinct attribute rows that cannot be migrated, with the first failing check.
SELECT DISTINCT a.legacy_id, a.fieldid, a.value, a.seq,
       CASE WHEN a.legacy_id IS NULL THEN 'null_legacy_id'
            WHEN a.fieldid IS NULL THEN 'null_fieldid'
            ELSE 'unknown_fieldid' END AS reason
FROM profile_attributes a
WHERE a.legacy_id IS NULL OR a.fieldid IS NULL
   OR a.fieldid NOT IN (SELECT fieldid FROM profile_fields)
