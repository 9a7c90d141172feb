-- Attribute changes per UTC day and decoded name (null when undecodable), with distinct users.
SELECT CAST(a.changed_at AS DATE) AS day, f.attribute, count(*) AS changes,
       count(DISTINCT a.legacy_id) AS users
FROM (SELECT DISTINCT * FROM profile_attributes) a
LEFT JOIN profile_fields f ON f.fieldid = a.fieldid
GROUP BY 1, 2
