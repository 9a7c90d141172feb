"""Table-level operators of the migration: resolve, decode, reshape, upsert, reports."""
