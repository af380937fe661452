"""Stored tables: keyed merges into Parquet, JSON copies and exports."""
