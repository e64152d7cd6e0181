"""Reading inputs: Parquet tables, raw-table profile and preview, and workbook decoding."""
