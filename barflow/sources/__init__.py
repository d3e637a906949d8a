"""Data sources and sinks: the quote API, landing zone files, and Parquet and JDBC tables."""
