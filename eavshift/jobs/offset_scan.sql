-- The ID-map rows after the first 100 in a fixed order.
SELECT legacy_id, profile_id, username
FROM legacy_users
ORDER BY legacy_id, profile_id NULLS FIRST, username NULLS FIRST
OFFSET 100
