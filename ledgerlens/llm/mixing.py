"""Mixing document sources to target weights by capped water-filling.

Every source gets a share of the whole mix by its weight, but never more than ``max_epochs`` times
its own size; what a full source can't take is shared among the others by weight, until no source
is above its limit. The words of a source's target are then dealt to its documents: whole
repetitions for all of them, and one more for as many documents, in a seeded order, as the rest of
the target holds. The document at that border gives only its first words, so that the words taken
equal the rounded target.

A null text has size 0. Null is a source of its own and comes last. Repeated rows count as
documents of their own. A source without words has target 0. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources.tables import table_path
from ledgerlens.sources.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    With the sources in order of limit by weight, those before some place are full. Each place
    gives a common level: the words left over, by the weight left over. The true one is the highest.
    """
    every = Window.partitionBy(F.lit(0))
    by_name = every.orderBy(F.col("source").asc_nulls_last())
    by_limit = every.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("limit", F.col("source_size").cast("double") * max_epochs)
        .withColumn("level", (F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                    / F.sum("weight").over(after))
        .withColumn("target", F.least("limit", F.max("level").over(every) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3, seed: int = 17,
        keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every document with ``size``, ``source_size``, ``target`` and ``taken``.

    ``docs`` has ``doc_id``, ``text`` and ``source``. ``taken`` counts the words the mix takes from
    the document, repetitions included. Kept columns that share a name with a result are left out.
    """
    made = {"size", "source_size", "target", "taken"}
    rows = docs.select(
        F.struct(*[F.col(c) for c in keep if c not in made]).alias("row"),
        F.col("source"), word_count(F.col("text")).alias("size"),
        F.xxhash64(F.col("doc_id"), F.lit(seed)).alias("place"))
    rows = rows.withColumn("bucket", F.shiftrightunsigned("place", 64 - (BUCKETS - 1).bit_length()).cast("int"))
    buckets = materialize(rows.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "mix-buckets")
    targets = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    targets = (
        targets.withColumn("repeats", F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size")))
                           .otherwise(0).cast("long"))
        .withColumn("rest", F.round("target").cast("long") - F.col("repeats") * F.col("source_size")))
    so_far = Window.partitionBy("source").orderBy("bucket")
    cut = (
        buckets.withColumn("upto", F.sum("words").over(so_far)).alias("b")
        .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
        .groupBy("t.source", "source_size", "target", "repeats", "rest")
        .agg(F.min(F.when(F.col("upto") > F.col("rest"), F.struct("bucket", (F.col("upto") - F.col("words")).alias("before"))))
             .alias("cut"))
        .select(F.col("source").alias("of"), "source_size", "target", "repeats",
                F.coalesce("cut.bucket", F.lit(BUCKETS)).alias("cut"),
                (F.col("rest") - F.coalesce("cut.before", "rest")).alias("left")))
    dealt = rows.join(materialize(cut, "mix-targets"), F.col("source").eqNullSafe(F.col("of")))
    # Only the rows of the bucket at the border are put in order one by one.
    ordered = Window.partitionBy("source").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(ordered), F.lit(0))
    border = dealt.where(F.col("bucket") == F.col("cut")).withColumn(
        "more", F.greatest(F.lit(0), F.least("size", F.col("left") - before)))
    others = dealt.where(F.col("bucket") != F.col("cut")).withColumn(
        "more", F.when(F.col("bucket") < F.col("cut"), F.col("size")).otherwise(0))
    return others.unionByName(border).select(
        "row.*", "size", "source_size", "target",
        (F.col("repeats") * F.col("size") + F.col("more")).cast("long").alias("taken"))


def repetitions(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, one for each repetition, numbered from 0 in ``repetition``.

    A partial repetition holds the document's first words, joined by single spaces.
    """
    names = [c for c in docs.columns if c != "repetition"]
    mixed = mix(docs.select(F.struct(*names).alias("whole"), "doc_id", "text", "source"), keep=["whole"], **options)
    each = mixed.where("taken > 0").withColumn(
        "repetition", F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)))
    left = (F.col("taken") - F.col("repetition") * F.col("size")).cast("int")
    part = F.array_join(F.slice(F.regexp_extract_all("whole.text", F.lit(WORD), 0), F.lit(1), left), " ")
    text = F.when(left >= F.col("size"), F.col("whole.text")).otherwise(part)
    return each.select(*[text.alias(c) if c == "text" else F.col("whole")[c].alias(c) for c in names], "repetition")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents at weights 5, 2, 1 in turn, each source three times at most."""
    return mix(spark.read.parquet(table_path(data_dir, "documents")))
