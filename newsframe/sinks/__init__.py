"""Writers for text lines, TSV and Parquet outputs."""
