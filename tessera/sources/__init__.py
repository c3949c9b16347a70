"""Reading and writing tables: Parquet tables by name, landed JSON feeds, CSV/JSON/Parquet layouts."""
