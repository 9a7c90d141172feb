-- Every distinct attribute row once.
SELECT DISTINCT legacy_id, fieldid, value, seq, changed_at FROM profile_attributes
