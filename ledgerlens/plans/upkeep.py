"""A large current-state table that follows arriving batches without being written anew each time.

The table is a base and the batches merged since. A batch is written as its own small part and counts
from the moment its line stands in the log, so the log and what readers see can't differ: a batch that
stopped half way is done again, one that is in the log is not. ``fold`` writes a new base from time to
time. Nothing is deleted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from ledgerlens.functions.dates import resolve_as_of, resolve_date, shift_months, ts_literal
from ledgerlens.operators.current_state import current_transactions, merge_versions
from ledgerlens.sources.schemas import TRANSACTIONS
from ledgerlens.sources.sinks import latest_version, publish, read_if_present, read_published
from ledgerlens.sources.tables import load
from ledgerlens.sources.workspace import fresh_dir, run_stamp

KEY, VERSION = "transaction_id", "loaded_at"
LOG = StructType([
    StructField("batch_month", DateType()), StructField("batch_rows", LongType()), StructField("inserted_ids", LongType()),
    StructField("replaced_ids", LongType()), StructField("table_rows", LongType()), StructField("table_amount", DecimalType(28, 2)),
    StructField("priced_rows", LongType()), StructField("part", StringType())])
PARTS = StructType([*TRANSACTIONS.fields, StructField("part", StringType())])


def read_log(spark: SparkSession, table: str) -> DataFrame:
    return read_if_present(spark, f"{table}/log", LOG)


def log_lines(spark: SparkSession, table: str) -> list:
    """The log, one line per batch, oldest first."""
    return sorted(read_log(spark, table).collect(), key=lambda line: line["part"])


def unfolded(spark: SparkSession, table: str, lines: list) -> list[str]:
    """The parts of logged batches that the base doesn't hold yet."""
    base = latest_version(spark, table) or ""
    return [line["part"] for line in lines if line["part"] > base]


def read_payments(spark: SparkSession, table: str, lines: list | None = None) -> DataFrame:
    """The latest version of every payment: the base and the batches logged since."""
    base = read_published(spark, table, TRANSACTIONS)
    parts = unfolded(spark, table, log_lines(spark, table) if lines is None else lines)
    if not parts:
        return base
    changes = read_if_present(spark, f"{table}/changes", PARTS).where(F.col("part").isin(parts)).drop("part")
    return merge_versions(base, changes, KEY, VERSION)


def fold(spark: SparkSession, table: str) -> None:
    """Write a new base that holds all logged batches. Run it while no batch is being applied."""
    publish(read_payments(spark, table), table)


def _totals(payments: DataFrame) -> tuple:
    """Rows, rows with an amount, and the sum of amounts."""
    row = payments.agg(F.count("*").alias("n"), F.count("incentive_amount").alias("priced"), F.sum("incentive_amount").alias("amount")).first()
    return row["n"], row["priced"], row["amount"] or 0


def apply_batch(spark: SparkSession, table: str, month: date, batch: DataFrame) -> None:
    """Merge the batch of ``month`` into the table and log what it changed; once logged, it changes nothing more.

    Only the ids of the batch are looked up in the table, and only its rows are written.
    """
    lines = log_lines(spark, table)
    if any(line["batch_month"] == month for line in lines):
        return
    part = run_stamp()
    current_transactions(batch).write.parquet(f"{table}/changes/part={part}")
    new = spark.read.schema(TRANSACTIONS).parquet(f"{table}/changes/part={part}")
    old = read_payments(spark, table, lines).join(new.select(KEY), KEY, "left_semi").select(
        KEY, F.col(VERSION).alias("old_version"), F.col("incentive_amount").alias("old_amount"))
    wins = F.col("old_version").isNull() | (F.col(VERSION) > F.col("old_version"))
    amount = F.when(wins, F.col("incentive_amount")).otherwise(F.col("old_amount"))
    change = new.join(old, KEY, "left").agg(
        F.count_if(F.col("old_version").isNull()).alias("inserted"), F.count("old_version").alias("replaced"),
        (F.count(amount) - F.count("old_amount")).alias("priced"),
        (F.coalesce(F.sum(amount), F.lit(0)) - F.coalesce(F.sum("old_amount"), F.lit(0))).alias("amount")).first()
    rows, priced, total = ((lines[-1]["table_rows"], lines[-1]["priced_rows"], lines[-1]["table_amount"] or 0) if lines
                           else _totals(read_published(spark, table, TRANSACTIONS)))
    priced, total = priced + change["priced"], total + change["amount"]
    line = (month, batch.count(), change["inserted"], change["replaced"], rows + change["inserted"], total if priced else None, priced, part)
    spark.createDataFrame([line], LOG).coalesce(1).write.mode("append").parquet(f"{table}/log")


def current_state_upkeep_job(spark: SparkSession, data_dir: str, first_month="2025-04-01", dest: str | None = None,
                             fold_every: int = 3) -> DataFrame:
    """Build the payments table as it stood before ``first_month``, then merge each later month's arrivals.

    Returns the log, one row per batch. After a stop, the same call with the same ``dest`` goes on with the
    batch that was unfinished. Every ``fold_every`` batches the base is written anew.
    """
    first = resolve_date(first_month).replace(day=1)
    table = dest or fresh_dir(spark, "payments_upkeep")
    arrivals = load(spark, data_dir, "transactions")
    if latest_version(spark, table) is None:
        publish(current_transactions(arrivals.where(F.col(VERSION) < ts_literal(first))), table)
    months = arrivals.where(F.col(VERSION) >= ts_literal(first)).select(F.trunc(F.col(VERSION).cast("date"), "month").alias("month")).distinct()
    for month in sorted(r["month"] for r in months.collect()):
        upto = shift_months(resolve_as_of(month), 1)
        apply_batch(spark, table, month, arrivals.where((F.col(VERSION) >= ts_literal(month)) & (F.col(VERSION) < ts_literal(upto))))
        if len(unfolded(spark, table, log_lines(spark, table))) >= fold_every:
            fold(spark, table)
    return read_log(spark, table).select("batch_month", "batch_rows", "inserted_ids", "replaced_ids", "table_rows", "table_amount")
