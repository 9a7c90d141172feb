"""Sources and sinks: Parquet tables, JDBC reads, snapshots, the ledger and a keyed store."""
