"""Data sources: Parquet extracts, text files, a database and live directory trees."""
