"""Readers and writers for catalog tables, Parquet, CSV reports, models and run state."""
