"""Loading raw arrivals into current-state tables, and merging new batches into them.

A current-state table is a full table (see ``ledgerlens.sources.sinks``) and the changes that arrived
after it. A merge adds only its batch, readers take the latest version of each id, and ``compact``
writes a new full table from time to time. Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlens.functions.dates import resolve_as_of, ts_literal
from ledgerlens.operators import current_state as cs
from ledgerlens.sources.schemas import CASES, PARTNERS, TRANSACTIONS
from ledgerlens.sources.sinks import latest_version, publish, read_if_present, read_published
from ledgerlens.sources.tables import load
from ledgerlens.sources.workspace import fresh_dir, run_stamp


def merge_into(spark: SparkSession, table: str, batch: DataFrame, key: str, version_col: str) -> DataFrame:
    """Upsert ``batch`` into the table at ``table`` by ``key``; return the new table.

    Only the batch is written. A row is replaced only by a later ``version_col``, new ids are
    inserted, and a repeated batch changes nothing. A location without a table is an empty table.
    """
    cs.latest_per_key(batch, key, version_col).write.parquet(f"{table}/changes/arrived={run_stamp()}")
    return read_current(spark, table, batch.schema, key, version_col)


def read_current(spark: SparkSession, table: str, schema: StructType, key: str, version_col: str) -> DataFrame:
    """The latest version of every id: the last full table with the changes that arrived after it."""
    version = latest_version(spark, table)
    changes = read_if_present(spark, f"{table}/changes", StructType([*schema.fields, StructField("arrived", StringType())]))
    if version is None:
        return cs.latest_per_key(changes.select(*schema.fieldNames()), key, version_col)
    later = changes.where(F.col("arrived") > version).select(*schema.fieldNames())
    return cs.merge_versions(read_published(spark, table, schema), later, key, version_col)


def compact(spark: SparkSession, table: str, schema: StructType, key: str, version_col: str) -> DataFrame:
    """Write the current state as a new full table, so that readers need no older changes. Run it
    while no merge is writing."""
    publish(read_current(spark, table, schema, key, version_col), table)
    return read_published(spark, table, schema)


def transactions_ingest(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Raw arrivals -> current-state table (latest version per id) plus a quarantine of current
    rows missing a critical field. Raises if the stored schema differs from the declared one."""
    raw = load(spark, data_dir, "transactions", verify=True)
    dest = dest if dest else fresh_dir(spark, "transactions_current")
    current = cs.current_transactions(raw)
    publish(current, f"{dest}/current")
    table = read_published(spark, f"{dest}/current", TRANSACTIONS)
    publish(cs.missing_critical(table), f"{dest}/quarantine")
    return table


def transactions_merge(spark: SparkSession, data_dir: str, cutoff="2025-06-29 00:00:00",
                       dest: str | None = None) -> DataFrame:
    """Build the table from arrivals before ``cutoff``, then merge the later arrivals into it."""
    raw = load(spark, data_dir, "transactions", verify=True)
    cut = ts_literal(resolve_as_of(cutoff))
    dest = dest if dest else fresh_dir(spark, "transactions_merge")
    table = f"{dest}/current"
    publish(cs.current_transactions(raw.where(F.col("loaded_at") < cut)), table)
    return merge_into(spark, table, raw.where(F.col("loaded_at") >= cut), "transaction_id", "loaded_at")


def partners_merge(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Upsert the partner master extract into the partner dimension by ``partner_id``."""
    extract = load(spark, data_dir, "partners", verify=True)
    table = dest if dest else fresh_dir(spark, "partner_dimension")
    return merge_into(spark, table, extract.select(*PARTNERS.fieldNames()), "partner_id", "updated_at")


def cases_ingest(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Cases with repeated rows collapsed, plus a quarantine of cases whose priority has no SLA."""
    raw = load(spark, data_dir, "cases", verify=True)
    dest = dest if dest else fresh_dir(spark, "cases")
    publish(cs.distinct_cases(raw), f"{dest}/cases")
    table = read_published(spark, f"{dest}/cases", CASES)
    publish(cs.unmapped_priority(table), f"{dest}/quarantine")
    return table
