"""Preparing a training corpus: five stages, each written as a table before the next one reads it.

1. Language: texts without letters go, and texts in none of the languages that the labels name.
2. Near-copies: one document of each group that is at least 80 % alike stays.
3. Benchmark: documents that hold a benchmark item go.
4. Personal data: it is replaced in the texts, with the terms that give it away.
5. Mix: the documents are repeated so that the sources reach their weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import without_leaks
from ledgerlens.llm.disclosure import sanitise
from ledgerlens.llm.language import WINDOW, identify, learn
from ledgerlens.llm.mixing import repetitions
from ledgerlens.llm.near_copies import without_copies
from ledgerlens.sources.tables import table_path
from ledgerlens.sources.workspace import materialize

#: How sure the network must be that a text is in none of the languages.
SURE = 0.9


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the languages that the labels name, whichever it is; only sure misfits go.

    A text shorter than the network's window stays if it has a letter: a single key or name can make it look
    foreign. So does every such text when there are no labels.
    """
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    model = learn(docs.select("text", "lang"), others=True)
    if model is None:
        return lettered
    found = identify(lettered.select(F.struct("*").alias("row"), "text"), model)
    misfit = (F.col("lang_pred") == "und") & (F.col("score") >= SURE) & (F.octet_length("text") >= WINDOW)
    return found.where(~misfit).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies, and repeated rows once."""
    return without_copies(docs, percent=80)


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without benchmark items."""
    return without_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def no_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in every text."""
    return sanitise(docs)


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents until the sources reach their weights; ``repetition`` numbers the copies."""
    return repetitions(docs)


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_each),
    ("benchmark", no_benchmark),
    ("personal_data", no_personal_data),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
