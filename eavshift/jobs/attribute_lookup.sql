-- Every stored attribute row of legacy user 1007, copies included.
SELECT fieldid, value, legacy_id, seq FROM profile_attributes WHERE legacy_id = 1007
