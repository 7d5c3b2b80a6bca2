"""Batch reports, one function per report taking (spark, data_dir)."""
