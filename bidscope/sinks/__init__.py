"""Writers: Parquet, text and JSON reports, JDBC tables, versioned snapshots and the profile store."""
