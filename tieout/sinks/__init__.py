"""Writers for named files per scope (CSV, Parquet, XLSX) and for tables upserted by key."""
