-- Per field id missing from the dictionary (null included): rows, users, null values, first and last change.
SELECT a.fieldid, count(*) AS "rows", count(DISTINCT a.legacy_id) AS users,
       count(*) - count(a.value) AS null_values,
       min(a.changed_at) AS first_seen, max(a.changed_at) AS last_seen
FROM (SELECT DISTINCT * FROM profile_attributes) a
WHERE a.fieldid IS NULL OR a.fieldid NOT IN (SELECT fieldid FROM profile_fields)
GROUP BY a.fieldid
