"""Language identification by a small convolutional network over bytes.

Filters of two, three and four bytes slide over windows of fixed length; the strongest answer of
each filter in the window goes to a softmax over the languages. The network is trained in NumPy on a
bounded sample of labelled texts, one window each. A text's score is the mean over all its windows.

On request the network also learns what none of the languages looks like, from the same texts in
made-up alphabets. Texts in languages that it never saw then come out as ``und``, with a score above 0.

A text that is null or has no letter is ``und`` with score 0, and so is every text when there is
nothing to learn from. Equal texts get equal answers. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.textarrays import LOWER, slices, text_bytes
from ledgerlens.sources.tables import table_path

WINDOW, FILTERS, WIDTHS = 256, 8, (2, 3, 4)


def fold(doc_id: str, folds: int) -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % folds


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in rows of ``WINDOW``, the last of each text filled with zeros; rows per text."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    counts = np.maximum(-(-sizes // WINDOW), 1)
    out = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    moved = (np.cumsum(counts) - counts) * WINDOW - offsets[:-1]
    out[np.arange(len(data)) + np.repeat(moved, sizes)] = LOWER[data]
    return out.reshape(-1, WINDOW), counts


class ByteNetwork:
    """``filters[w]`` holds a weight for each place, byte and filter of width ``w``."""

    def __init__(self, languages: list[str], seed: int = 3):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.filters = {w: draw.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.out = draw.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest answer of each filter in each window, and where it was."""
        best, places = [], []
        for w, weights in self.filters.items():
            answer = sum(weights[j][rows[:, j:WINDOW - w + 1 + j]] for j in range(w))
            place = answer.argmax(axis=1)
            places.append(place)
            best.append(np.take_along_axis(answer, place[:, None], axis=1)[:, 0])
        return np.concatenate(best, axis=1), places

    def train(self, rows: np.ndarray, labels: np.ndarray, steps: int = 600, batch: int = 64, rate: float = 0.02, seed: int = 4):
        """Adaptive gradient steps on random batches; only the strongest places of a filter learn."""
        draw = np.random.default_rng(seed)
        params = [*self.filters.values(), self.out, self.bias]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        for step in range(1, steps + 1):
            pick = draw.integers(0, len(rows), batch)
            x, y = rows[pick], labels[pick]
            hidden, places = self.pooled(x)
            active = np.maximum(hidden, 0)
            error = softmax(active @ self.out + self.bias)
            error[np.arange(batch), y] -= 1
            error /= batch
            back = (error @ self.out.T) * (hidden > 0)
            grads = []
            for k, w in enumerate(WIDTHS):
                grad, part = np.zeros_like(self.filters[w]), back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(w):
                    np.add.at(grad[j], (np.take_along_axis(x, places[k] + j, axis=1), np.arange(FILTERS)), part)
                grads.append(grad)
            grads += [active.T @ error, error.sum(axis=0)]
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
        return self

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of each language for each text. Pairs of bytes are looked up as one."""
        rows, counts = windows(texts)
        pair = {w: (f[0][:, None] + f[1][None]).reshape(-1, FILTERS) for w, f in self.filters.items()}
        last = (self.filters[4][2][:, None] + self.filters[4][3][None]).reshape(-1, FILTERS)
        logits = []
        for start in range(0, len(rows), 1024):
            part = rows[start:start + 1024]
            pairs = part[:, :-1].astype(np.int32) * 256 + part[:, 1:]
            best = [
                pair[2][pairs].max(axis=1),
                (pair[3][pairs[:, :-1]] + self.filters[3][2][part[:, 2:]]).max(axis=1),
                (pair[4][pairs[:, :-2]] + last[pairs[:, 2:]]).max(axis=1)]
            logits.append(np.maximum(np.concatenate(best, axis=1), 0) @ self.out + self.bias)
        first = np.cumsum(counts) - counts
        return softmax(np.add.reduceat(np.concatenate(logits).astype(np.float64), first, axis=0) / counts[:, None])


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def foreign(rows: np.ndarray, seed: int = 5) -> np.ndarray:
    """The same windows in alphabets made up for each: letters trade places, or become bytes of other scripts."""
    draw = np.random.default_rng(seed)
    letters, high = np.arange(0x61, 0x7B), np.arange(0x80, 0x100)
    out = np.empty_like(rows)
    for k, row in enumerate(rows):
        code = np.arange(256, dtype=np.uint8)
        code[letters] = draw.permutation(letters) if k % 2 else draw.choice(high, len(letters))
        code[high] = draw.permutation(high)
        out[k] = code[row]
    return out


def learn(labelled: DataFrame, sample: int = 8000, others: bool = False) -> ByteNetwork | None:
    """Train on about ``sample`` different rows of ``text`` and ``lang``, chosen by their hash, one window of each.

    With ``others`` the network can also answer ``und``: none of the languages.
    """
    labelled = labelled.where("lang is not null and text rlike '\\\\p{L}'")
    key = F.xxhash64("text", "lang")
    total = labelled.select(key.alias("key")).distinct().count()
    if not total:
        return None
    chosen = F.pmod(key, F.lit(1_000_000)) < int(min(1.0, sample / total) * 1_000_000)
    begin = F.pmod(F.xxhash64("lang", "text"), F.greatest(F.length("text") - WINDOW // 2, F.lit(1))).cast("int") + 1
    rows = labelled.where(chosen).select(key.alias("key"), "lang", F.substring("text", begin, F.lit(WINDOW)).alias("text")) \
        .dropDuplicates(["key"]).toPandas() \
        .sort_values(["lang", "text"], ignore_index=True)
    if rows.empty:
        return None
    every, counts = windows(pa.array(rows.text))
    names, labels = np.unique(rows.lang.to_numpy(dtype=object), return_inverse=True)
    known, names = every[np.cumsum(counts) - counts], names.tolist()
    if others:
        known, labels, names = np.concatenate([known, foreign(known)]), np.append(labels, np.full(len(known), len(names))), [*names, "und"]
    return ByteNetwork(names).train(known, labels)


def identify(docs: DataFrame, model: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of these names are replaced."""
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def predict(batches):
        for batch in slices(batches, "text", 1 << 20):
            scores = model.scores(batch.column("text"))
            best = scores.argmax(axis=1)
            names = pa.array(model.languages, pa.string()).take(pa.array(best))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], names, pa.array(scores[np.arange(len(best)), best])], [*kept, "lang_pred", "score"])

    rows = docs.select(*kept)
    if model is None:
        return rows.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema], "lang_pred string", "score double"])
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return rows.mapInArrow(predict, schema).withColumns({
        "lang_pred": F.when(lettered, F.col("lang_pred")).otherwise("und"), "score": F.when(lettered, F.col("score")).otherwise(0.0)})


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds of ids."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = learn(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
