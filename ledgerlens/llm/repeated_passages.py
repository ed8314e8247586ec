"""Removing passages that repeat from document to document, by level-wise doubling.

Words that repeat for a whole window also repeat for half of it. So the first level looks at grams
of half the length, and only at one per window: the one with the least hash, which is the same
wherever the window stands. Only windows whose gram repeats in another document are extended to the
full length and compared again. A word goes if it lies in a window that also starts in a document
with a smaller id; windows are judged on the whole input, not on what is left.

A null text has no words. A text shorter than the window stays. A row without an id has no smaller
one and loses nothing. Repeated rows get equal results. An empty table gives no rows. Windows are
compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.textarrays import gram_hashes, slices, span_hashes, text_bytes, within_text, word_bounds
from ledgerlens.sources.tables import table_path
from ledgerlens.sources.workspace import materialize


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive values, the place of the least, the first of equal ones."""
    places, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        later = values[step:] < values[:-step]
        places = np.where(later, places[step:], places[:-step])
        values = np.where(later, values[step:], values[:-step])
        size += step
    return places


def _windows(texts: pa.Array, window: int):
    """Each window's first word, its text, the place of its gram, and all words' and grams' hashes."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_bounds(data, offsets)
    words = span_hashes(data, starts, ends)
    at, of = within_text(first, window)
    if not len(at):
        return at, of, at, words, words, first
    half = (window + 1) // 2
    grams = gram_hashes(words, half)
    return at, of, least_places(grams, window - half + 1)[at], words, grams, first


def _first_level(window: int):
    def grams_of(batches):
        for batch in slices(batches, "text"):
            at, of, place, _, grams, _ = _windows(batch.column("text"), window)
            if len(at):
                new = np.append(True, place[1:] != place[:-1])
                rows = pa.array(of[new])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row_key").take(rows), batch.column("doc_id").take(rows), pa.array(grams[place[new]].view(np.int64))],
                    ["row_key", "doc_id", "gram"])
    return grams_of


def _next_level(window: int):
    def windows_of(batches):
        for batch in slices(batches, "text"):
            batch = batch.filter(batch.column("grams").is_valid())
            if not batch.num_rows:
                continue
            at, of, place, words, grams, first = _windows(batch.column("text"), window)
            repeated = batch.column("grams")
            owner = np.repeat(np.arange(len(repeated)), np.asarray(repeated.value_lengths()))
            known = np.asarray(repeated.flatten()).view(np.uint64)
            alive = np.isin(grams[place] + of.astype(np.uint64), known + owner.astype(np.uint64))
            at, of = at[alive], of[alive]
            rows = pa.array(of)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key").take(rows), batch.column("doc_id").take(rows), pa.array((at - first[of]).astype(np.int32)),
                 pa.array(gram_hashes(words, window)[at].view(np.int64))],
                ["row_key", "doc_id", "start", "gram"])
    return windows_of


def _cut(window: int):
    def cut(batches):
        for batch in slices(batches, "text"):
            texts, counts, removed = [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                if starts.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    at = np.unique(starts.values.to_numpy())
                    edges[at] += 1
                    edges[at + window] -= 1
                    words = list(compress(words, np.cumsum(edges[:-1]) == 0))
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words) if removed[-1] or text.is_valid else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array([hashlib.sha256(t or b"").hexdigest() for t in texts]), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])
    return cut


def _repeated(rows: DataFrame) -> DataFrame:
    """Grams found under more than one id, with the smallest."""
    return rows.groupBy("gram").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")) \
        .where("first_id < last_id").select("gram", "first_id")


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept``, the words left, for every row."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    grams = materialize(texts.mapInArrow(_first_level(window), f"row_key long, doc_id {kind}, gram long"), "passage-grams")
    alive = materialize(grams.join(_repeated(grams), "gram").groupBy("row_key").agg(F.collect_set("gram").alias("grams")),
                        "passage-candidates")
    # Both joins deal the texts by the same key, so Spark shuffles them once.
    windows = texts.join(alive, "row_key", "left").select("row_key", "doc_id", "text", "grams") \
        .mapInArrow(_next_level(window), f"row_key long, doc_id {kind}, start int, gram long")
    covered = windows.join(_repeated(windows), "gram").where("doc_id > first_id") \
        .groupBy("row_key").agg(F.collect_set("start").alias("starts"))
    return texts.join(covered, "row_key", "left").select("doc_id", "text", "starts") \
        .mapInArrow(_cut(window), f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string, kept string")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats in 50-word passages of earlier ones, and a digest of the rest."""
    return without_repeats(spark.read.parquet(table_path(data_dir, "documents"))).drop("kept")
