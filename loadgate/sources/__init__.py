"""Sources and sinks: Parquet tables, raw CSV logs, summary CSVs, report
archives, storage listings, and the writers for reports and clean tables."""
