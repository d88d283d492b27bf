"""Ingest jobs over a folder of raw tables.

Each job writes the typed table and its quarantine under a fresh run
folder inside ``dest`` (by default the session's ``spark.checkpoint.dir``)
and returns the loaded rows as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.sources import ingest as ing
from quayside.sources import PoolTables


def ingest_lookups(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Load functions, occurrence kinds, courses and classes; report rows read, loaded and rejected."""
    return ing.ingest_lookups(PoolTables(spark, root), dest)


def ingest_workers(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Load the worker register."""
    return ing.ingest_workers(PoolTables(spark, root), dest)


def ingest_requests(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Load labour requests."""
    return ing.ingest_requests(PoolTables(spark, root), dest)


def ingest_slots(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Load job slots, one copy per slot, orphans quarantined."""
    return ing.ingest_slots(PoolTables(spark, root), dest)


def ingest_occurrences(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Load the occurrence version history."""
    return ing.ingest_occurrences(PoolTables(spark, root), dest)


def ingest_qualifications(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Load qualification records."""
    return ing.ingest_qualifications(PoolTables(spark, root), dest)


def ingest_presence(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Load presence records, one copy each; unknown workers and impossible shifts are quarantined."""
    return ing.ingest_presence(PoolTables(spark, root), dest)


def ingest_rotation_lists(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Load rotation list places."""
    return ing.ingest_rotation_lists(PoolTables(spark, root), dest)


def ingest_turn_pointers(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Load turn pointers, one per list, round and roll call."""
    return ing.ingest_turn_pointers(PoolTables(spark, root), dest)


def ingest_enrolments(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Load class enrolments."""
    return ing.ingest_enrolments(PoolTables(spark, root), dest)
