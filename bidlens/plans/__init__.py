"""End-to-end jobs over a folder of stored tables, one function of (spark, data_dir) per report."""
