-- Attribute rows stored more than once, with their number of copies.
SELECT legacy_id, fieldid, value, seq, changed_at, count(*) AS copies
FROM profile_attributes
GROUP BY ALL
HAVING count(*) >= 2
