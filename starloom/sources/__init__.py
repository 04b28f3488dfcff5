"""Sources and sinks: Parquet tables, landing folders, workbooks, bulk-load text and databases."""
