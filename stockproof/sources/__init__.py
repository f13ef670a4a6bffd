"""Read ledgers from Parquet, catalogs, databases and text exports, and publish tables."""
