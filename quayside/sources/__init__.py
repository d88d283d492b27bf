"""Typed readers and ingest checks for the pool's Parquet tables."""

from quayside.sources.tables import PoolTables, SchemaMismatch, read_table

__all__ = ["PoolTables", "SchemaMismatch", "read_table"]
