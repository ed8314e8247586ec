"""Document quality by logistic regression over hashed word n-grams.

A text is cut into runs of letters and digits and runs of other signs. Its features are the hashes
of single runs and of neighbouring pairs, weighted by their share of the text. The weights are
trained with follow-the-regularised-leader updates on a bounded sample of labelled texts, and a text
is scored as one sparse dot product.

A null text is empty; an empty text scores by the bias alone. Rows without a label aren't learned
from. Without any, every text scores 0.5. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.language import fold
from ledgerlens.llm.textarrays import SEPARATOR, mix, slices, span_hashes, text_bytes
from ledgerlens.sources.tables import table_path

SIZE, WEIGHT = 1 << 18, 8.0
KIND = np.full(256, 2, np.uint8)
KIND[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
KIND[SEPARATOR] = 0


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of all texts in a row, and where each text's begin."""
    data, offsets = text_bytes(texts)
    kind = KIND[data]
    new = np.ones(len(data), bool)
    new[1:] = kind[1:] != kind[:-1]
    new[offsets[(offsets > 0) & (offsets < len(data))]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(data))
    real = kind[starts] > 0
    starts, ends = starts[real], ends[real]
    runs = span_hashes(data, starts, ends)
    of = np.searchsorted(offsets, starts, side="right") - 1
    # A pair of equal neighbours is one feature, whatever the run is.
    pairs = np.where(runs[1:] == runs[:-1], np.uint64(1), mix(runs[:-1] * np.uint64(31) + runs[1:]))
    inside = of[1:] == of[:-1]
    grams = np.stack([runs, np.append(pairs, np.zeros(min(len(runs), 1), np.uint64))], axis=1)
    use = np.stack([np.ones(len(runs), bool), np.append(inside, np.zeros(min(len(runs), 1), bool))], axis=1)
    counts = np.bincount(of, use.sum(axis=1), len(texts)).astype(np.int64)
    return (grams[use] % np.uint64(SIZE)).astype(np.int32), np.append(0, np.cumsum(counts))


class Leader:
    """Follow-the-regularised-leader: per weight, the sum of gradients and of their squares."""

    def __init__(self, rate: float = 0.3, l1: float = 0.02, l2: float = 0.1):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z, self.n = np.zeros(SIZE + 1), np.zeros(SIZE + 1)

    def weights(self, at) -> np.ndarray:
        z = self.z[at]
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((1 + np.sqrt(self.n[at])) / self.rate + self.l2))

    def learn(self, grams: np.ndarray, label: int) -> None:
        at, counts = np.unique(grams, return_counts=True)
        at, x = np.append(at, SIZE), np.append(WEIGHT * counts / max(len(grams), 1), 1.0)
        w = self.weights(at)
        g = (1 / (1 + np.exp(-w @ x)) - label) * x
        self.z[at] += g - (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / self.rate * w
        self.n[at] += g * g


def learn(labelled: DataFrame, sample: int = 8000, passes: int = 4, seed: int = 9) -> np.ndarray:
    """Weights, the bias last, from about ``sample`` rows (``text``, ``quality`` 0 or 1) chosen by hash."""
    def grams(batches):
        for batch in slices(batches, "text"):
            found, first = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array([found[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())],
                ["doc_id", "quality", "grams"])

    schema = f"doc_id {dict(labelled.dtypes)['doc_id']}, quality int, grams binary"
    rows = labelled.select("doc_id", F.col("quality").cast("int").alias("quality"), "text").mapInArrow(grams, schema).toPandas()
    rows = rows.sort_values(["doc_id", "quality"], ignore_index=True)
    model, draw = Leader(), np.random.default_rng(seed)
    for _ in range(passes):
        for k in draw.permutation(len(rows)):
            model.learn(np.frombuffer(rows.grams[k], np.int32), int(rows.quality[k]))
    return model.weights(np.arange(SIZE + 1)).astype(np.float32)


def sampled_labels(labels: DataFrame, sample: int) -> DataFrame:
    """About ``sample`` of the labels, chosen by the hash of their id, so few enough to broadcast."""
    total = labels.count()
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(min(1.0, sample / max(total, 1)) * 1_000_000)
    return F.broadcast(labels.where(chosen))


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, for every row."""
    def scores(batches):
        for batch in slices(batches, "text"):
            grams, first = features(batch.column("text"))
            total = np.append(0.0, np.cumsum(weights[grams], dtype=np.float64))
            counts = np.diff(first)
            logit = weights[SIZE] + WEIGHT * (total[first[1:]] - total[first[:-1]]) / np.maximum(counts, 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-logit)))], ["doc_id", "score"])
    return docs.select("doc_id", "text").mapInArrow(scores, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def document_quality(spark: SparkSession, data_dir: str, sample: int = 8000) -> DataFrame:
    """The quality of every document, learned from the labels of four of five folds of ids."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).where("quality is not null and doc_id is not null")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    chosen = sampled_labels(labels.where(~held_out).select("doc_id", "quality"), sample)
    weights = learn(docs.join(chosen, "doc_id"))
    return score(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
