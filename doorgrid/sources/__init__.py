"""Readers that load the registers from Parquet tables or raw delivery files."""
