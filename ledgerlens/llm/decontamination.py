"""Benchmark items leaked into documents, found by q-gram filtering and banded alignment.

An item of ``m`` bytes that stands in a text with at most ``k`` edits shares ``m + 1 - q (k + 1)`` of
its grams of ``q`` bytes with it, on diagonals no further apart than ``k``. So the grams that a text
shares with an item are counted in overlapping bands of diagonals; only regions that reach the bound
are aligned, within the band. ASCII letters are lower-cased, and a null text is empty.

The items are the query set. They go to the tasks in blocks of bounded size, each met by all texts.
Items shorter than ``min_bytes`` say nothing about a leak and are left out. Repeated rows and items
are reported each by itself. Without documents or items there are no leaks. A text is searched whole,
however long. Where an item fits at many overlapping places, as in a long line of dashes, the places
reported don't overlap by more than the edits allowed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.textarrays import LOWER, slices, text_bytes
from ledgerlens.sources.tables import table_path

Q = 12


def byte_grams(data: np.ndarray) -> np.ndarray:
    """A hash of every ``Q`` consecutive bytes."""
    count = len(data) - Q + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    data = np.ascontiguousarray(data)
    first = np.ndarray((count,), "<u8", data, 0, (1,))
    last = np.ndarray((count,), "<u4", data, 8, (1,))
    return (first ^ (last * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)


def align(item: np.ndarray, text: np.ndarray, low: int, width: int) -> np.ndarray:
    """The least edits that turn ``item`` into a piece of ``text`` that ends at ``low + len(item) + i``, for i below ``width``.

    The piece may begin anywhere in a band of ``width`` diagonals from ``low`` on, and its alignment stays in there.
    """
    padded = np.full(len(item) + width, 256, np.int16)
    inside = text[max(low, 0):low + len(padded)]
    padded[max(-low, 0):max(-low, 0) + len(inside)] = inside
    steps, far = np.arange(width), len(item) + len(text) + 1
    row = np.zeros(width, np.int64)
    for i, byte in enumerate(item):
        best = np.minimum(row + (padded[i:i + width] != byte), np.append(row[1:], far) + 1)
        row = np.minimum.accumulate(best - steps) + steps
    return np.where(low + len(item) + steps <= len(text), row, far)


class Items:
    """The grams of a block of items, with each item's edit budget and bound.

    Only grams that stand in an item once are counted, by diagonal, so a line of dashes counts for nothing. An item
    that is mostly such repetition has each different gram counted instead, within a stretch of text of its own length.
    Either way a place in a text meets an item once at most.
    """

    def __init__(self, rows: list[tuple[object, str]], edits: float):
        self.ids = [r[0] for r in rows]
        self.texts = [LOWER[np.frombuffer(r[1].encode(), np.uint8)] for r in rows]
        sizes = np.array([len(t) for t in self.texts])
        self.budget = np.minimum((sizes * edits).astype(int), sizes // Q - 1)
        self.bound = sizes + 1 - Q * (self.budget + 1)
        self.reach, self.lead = self.budget.copy(), self.budget.copy()
        grams, places = [], []
        for i, text in enumerate(self.texts):
            different, place, times = np.unique(byte_grams(text), return_index=True, return_counts=True)
            repeated = len(text) - Q + 1 - int((times == 1).sum())
            if 2 * repeated <= self.bound[i]:
                self.bound[i] -= repeated
                different, place = different[times == 1], place[times == 1]
            else:
                self.reach[i] = self.lead[i] = len(text) + self.budget[i]
                place = np.zeros_like(place)
            grams.append(different)
            places.append(place)
        all_grams = np.concatenate(grams)
        order = np.argsort(all_grams, kind="stable")
        self.grams, self.first = np.unique(all_grams[order], return_index=True)
        self.first = np.append(self.first, len(order))
        self.item = np.repeat(np.arange(len(rows)), [len(g) for g in grams])[order]
        self.place = np.concatenate(places)[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.grams >> np.uint64(44)] = True

    def regions(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, and the first and last diagonal of every region that reaches the item's bound."""
        grams = byte_grams(data)
        at = np.flatnonzero(self.maybe[grams >> np.uint64(44)])
        known = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        text = np.searchsorted(offsets, at, side="right") - 1
        real = (self.grams[known] == grams[at]) & (at + Q <= offsets[text + 1])
        at, known, text = at[real], known[real], text[real]
        times = self.first[known + 1] - self.first[known]
        entry = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times) + np.repeat(self.first[known], times)
        zero = int(self.place.max())
        pair = np.repeat(text, times) * len(self.ids) + self.item[entry]
        key = np.sort((pair << 32) + np.repeat(at - offsets[text], times) - self.place[entry] + zero)
        item = (key >> 32) % len(self.ids)
        shared = np.searchsorted(key, key + self.reach[item], side="right") - np.arange(len(key))
        enough = shared >= self.bound[item]
        key, item = key[enough], item[enough]
        # Bands that overlap are one region.
        low, high = key - self.lead[item], key + 2 * self.budget[item]
        begins = np.flatnonzero(np.append(True, (low[1:] > high[:-1]) | (key[1:] >> 32 != key[:-1] >> 32))) if len(key) else key
        for first, last in zip(begins, np.append(begins[1:], len(key)) - 1):
            base = (int(key[first]) >> 32 << 32) + zero
            yield int(key[first] >> 32) // len(self.ids), int(item[first]), int(low[first]) - base, int(high[last]) - base

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """Text, item, edits, and first and last byte of every leak in a slice of texts."""
        data, offsets = text_bytes(texts)
        data = LOWER[data]
        if not len(self.grams) or len(data) < Q:
            return
        for text, which, low, high in self.regions(data, offsets):
            budget, pattern = int(self.budget[which]), self.texts[which]
            whole, low = data[offsets[text]:offsets[text + 1]], max(low, -budget)
            if high < low:
                continue
            edits = align(pattern, whole, low, high - low + 1)
            good = np.flatnonzero(edits <= budget)
            while len(good):
                near = good[:np.searchsorted(good, good[0] + 2 * budget, side="right")]
                best = int(near[edits[near].argmin()])
                end = low + best + len(pattern)
                back = whole[max(end - len(pattern) - budget, 0):end][::-1]
                yield text, which, int(edits[best]), end - (_length(pattern, back) if edits[best] else len(pattern)), end
                good = good[np.searchsorted(good, best + len(pattern) - budget):]


def _length(pattern: np.ndarray, back: np.ndarray) -> int:
    """How many bytes of ``back``, from its beginning, the reversed pattern matches best."""
    row, steps = np.arange(len(back) + 1), np.arange(len(back) + 1)
    for i, byte in enumerate(pattern[::-1]):
        best = np.append(i + 1, np.minimum(row[:-1] + (back != byte), row[1:] + 1))
        row = np.minimum.accumulate(best - steps) + steps
    return int(row.argmin())


def item_blocks(items: DataFrame, edits: float, min_bytes: int, block_bytes: int) -> Iterator[Items]:
    """The items in blocks of about ``block_bytes``, fetched one after another."""
    fit = items.where(F.octet_length("text") >= min_bytes).select("item_id", "text")
    total = fit.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes)
    for k in range(blocks):
        rows = fit.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        if rows:
            yield Items([tuple(r) for r in rows], edits)


def leaks(docs: DataFrame, items: DataFrame, edits: float = 0.06, min_bytes: int = 32, block_bytes: int = 1 << 20) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits``, and the leak's ``start`` and ``end`` in characters of the text."""
    types = {**dict(docs.dtypes), **dict(items.dtypes)}
    schema = f"doc_id {types['doc_id']}, item_id {types['item_id']}, edits int, start long, end long"

    def search(block: Items):
        def found(batches):
            for batch in slices(batches, "text"):
                rows = []
                for text, which, n, start, end in block.leaks(batch.column("text")):
                    whole = batch.column("text")[text].as_py().encode()
                    before = len(whole[:start].decode(errors="ignore"))
                    rows.append((text, block.ids[which], n, before, before + len(whole[start:end].decode(errors="ignore"))))
                if rows:
                    text, item, n, start, end = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(text)), pa.array(item), pa.array(n, pa.int32()),
                         pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["doc_id", "item_id", "edits", "start", "end"])
        return found

    out = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items, edits, min_bytes, block_bytes):
        out = out.union(docs.select("doc_id", "text").mapInArrow(search(block), schema))
    return out


def without_leaks(docs: DataFrame, items: DataFrame, edits: float = 0.06, min_bytes: int = 32,
                  block_bytes: int = 1 << 20) -> DataFrame:
    """The rows of ``docs`` that hold no item, with all their columns."""
    def clean(block: Items):
        def kept(batches):
            for batch in slices(batches, "text"):
                leaked = np.zeros(batch.num_rows, bool)
                leaked[[leak[0] for leak in block.leaks(batch.column("text"))]] = True
                yield batch.filter(pa.array(~leaked))
        return kept

    for block in item_blocks(items, edits, min_bytes, block_bytes):
        docs = docs.mapInArrow(clean(block), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item, or a slightly changed one."""
    return leaks(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))
