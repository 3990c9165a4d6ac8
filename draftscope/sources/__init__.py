"""Readers: landed Parquet tables, JSON match files and raw API payloads."""
