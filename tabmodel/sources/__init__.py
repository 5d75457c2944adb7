"""Sources and sinks: parquet tables, text (CSV) exports and spreadsheet workbooks."""
