"""Jobs over a folder of survey tables: one function per query, each taking (spark, data_dir)."""
