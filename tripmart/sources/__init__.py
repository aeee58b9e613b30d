"""Sources and sinks: landed web responses, CSV files and the Parquet table store."""
