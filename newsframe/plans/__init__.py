"""End-to-end jobs and one function per named query, each taking (spark, tables_dir)."""
