"""Reading and writing repositories: Parquet exports, snapshots, backups and JDBC databases."""
