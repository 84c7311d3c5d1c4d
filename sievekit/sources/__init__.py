"""Sources and sinks: tables, CSV landing files, Parquet layers, the run log, the catalog."""
