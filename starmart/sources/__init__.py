"""Sources and sinks: Parquet tables, CSV text, the raw zone and the catalog."""
