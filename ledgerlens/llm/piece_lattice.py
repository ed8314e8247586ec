"""How likely texts are under a language model of words and subword pieces.

A word can be cut into the pieces of a public vocabulary in many ways. The lattice model sums the
probability of all of them, by a forward recursion in log space. The pieces begin with weights from
their ranks in the vocabulary and are fitted to the distinct training words in three rounds of
expected counts. A word seen in training is also one arc of its own: its count, less a discount,
and the mass so gained goes to the lattice. So no word is impossible.

ASCII letters are lower-cased. A null text is empty and scores its end alone. Repeated rows count
and score each by itself. Without training texts words score by the lattice alone. An empty table
gives no rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.language import fold
from ledgerlens.llm.textarrays import LOWER, mix, slices, span_hashes, text_bytes, word_bounds
from ledgerlens.llm.vocabulary import read_ranks
from ledgerlens.sources.tables import table_path
from ledgerlens.sources.workspace import materialize

LONGEST = 8
STEP, CODES = np.uint64(0x9E3779B97F4A7C15), mix(np.arange(1, 257, dtype=np.uint64))
MASKS = [np.uint64(2 ** (8 * n) - 1) for n in range(1, LONGEST + 1)]


class PieceLattice:
    """Pieces with the natural logarithm of their probability, and that of a word's end.

    A piece with a leading space can only begin a word. Those and the pieces of more than 8 bytes are
    looked up by hash, all others by their bytes.
    """

    def __init__(self, ranks: dict[bytes, int]):
        ranks = {p: r for p, r in ranks.items() if p == p.lower() and not p.isspace() and b" " not in p[1:]}
        ranks = {bytes([b]): len(ranks) for b in range(256)} | ranks
        near = [p for p in ranks if len(p) == 1 or len(p) <= LONGEST and p[:1] != b" "]
        near.sort(key=lambda p: (len(p), int.from_bytes(p, "little")))
        far, groups = sorted(ranks.keys() - set(near)), {}
        for k, p in enumerate(far, len(near)):
            opens, letters, value = p[:1] == b" ", p.removeprefix(b" "), 0
            for b in letters:
                value = (value * int(STEP) + int(CODES[b])) % 2**64
            groups.setdefault((opens, len(letters)), []).append((value, k))
        self.far = {g: (np.array([v for v, _ in sorted(x)], np.uint64), np.array([k for _, k in sorted(x)])) for g, x in groups.items()}
        self.keys = np.array([int.from_bytes(p, "little") for p in near] + [2**64 - 1] * len(far), np.uint64)
        self.first = np.searchsorted([len(p) for p in near], range(1, LONGEST + 2))
        self.fit(1 / (100.0 + np.array([ranks[p] for p in near + far])), 0.25)

    def fit(self, weights: np.ndarray, end_share: float) -> None:
        self.scores = np.append(np.log(weights / weights.sum() * (1 - end_share)), -np.inf)
        self.end = math.log(end_share)

    def _arcs(self, data: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """For each length, the piece that begins at each byte, or -1."""
        eight = np.ndarray((len(data),), "<u8", np.append(data, np.zeros(LONGEST, np.uint8)), 0, (1,))
        room, arcs = ends - np.arange(len(data)), []
        for n in range(LONGEST):
            keys = self.keys[self.first[n]:self.first[n + 1]]
            if not len(keys):
                arcs.append(np.full(len(data), -1))
                continue
            gram = eight & MASKS[n]
            at = np.minimum(np.searchsorted(keys, gram), len(keys) - 1)
            arcs.append(np.where((keys[at] == gram) & (room > n), at + self.first[n], -1))
        return arcs

    def _far_arcs(self, data: np.ndarray, ends: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """First byte, length and piece of every arc that is looked up by hash."""
        opens = np.zeros(len(data) + 1, bool)
        opens[starts] = True
        at, hashes, found = np.arange(len(data)), np.zeros(len(data), np.uint64), [np.zeros((3, 0), np.int64)]
        for n in range(1, max((n for _, n in self.far), default=0) + 1):
            room = ends[at] - at >= n
            at, hashes = at[room], hashes[room]
            hashes = hashes * STEP + CODES[data[at + n - 1]]
            for first in (True, False):
                if (first, n) in self.far and len(at):
                    keys, pieces = self.far[first, n]
                    here, seen = (at[opens[at]], hashes[opens[at]]) if first else (at, hashes)
                    place = np.minimum(np.searchsorted(keys, seen), len(keys) - 1)
                    hit = keys[place] == seen
                    found.append(np.stack([here[hit], np.full(hit.sum(), n), pieces[place[hit]]]))
        return np.concatenate(found, axis=1)

    def run(self, words: pa.Array, expect: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """The log-probability of each word, and on demand the expected count of each piece."""
        words = words.cast(pa.large_binary())
        offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        sizes = np.diff(offsets)
        ends, owner = np.repeat(offsets[1:], sizes), np.repeat(np.arange(len(words)), sizes)
        arcs = self._arcs(data, ends)
        far_at, far_size, far_piece = self._far_arcs(data, ends, offsets[:-1])
        far_from, far_score = far_at + owner[far_at], self.scores[far_piece]
        order = np.argsort(-sizes, kind="stable")
        far_row = np.argsort(order)[owner[far_at]]
        begin, sizes = offsets[:-1][order], sizes[order]
        node = begin + order  # a word of n bytes has n + 1 nodes
        ahead = np.full(len(data) + len(words), -np.inf)
        ahead[node] = 0
        longest = int(sizes[0]) if len(sizes) else 0

        def by_step(steps: np.ndarray) -> list[np.ndarray]:
            turn = np.argsort(steps, kind="stable")
            return np.split(turn, np.searchsorted(steps[turn], np.arange(1, longest + 2)))

        far = by_step(far_at - offsets[owner[far_at]] + far_size)
        for k in range(1, longest + 1):
            m = int(np.searchsorted(-sizes, -k, side="right"))
            total = np.full(m, -np.inf)
            for n in range(1, min(k, LONGEST) + 1):
                total = np.logaddexp(total, ahead[node[:m] + k - n] + self.scores[arcs[n - 1][begin[:m] + k - n]])
            np.logaddexp.at(total, far_row[far[k]], ahead[far_from[far[k]]] + far_score[far[k]])
            ahead[node[:m] + k] = total
        whole = np.empty(len(words))
        whole[order] = ahead[node + sizes]
        if not expect:
            return whole + self.end, None
        back = np.full(len(ahead), -np.inf)
        back[node + sizes] = 0
        far, far_to = by_step(ends[far_at] - far_at), far_from + far_size
        for k in range(1, longest + 1):
            m = int(np.searchsorted(-sizes, -k, side="right"))
            total, left = np.full(m, -np.inf), sizes[:m] - k
            for n in range(1, min(k, LONGEST) + 1):
                total = np.logaddexp(total, back[node[:m] + left + n] + self.scores[arcs[n - 1][begin[:m] + left]])
            np.logaddexp.at(total, far_row[far[k]], back[far_to[far[k]]] + far_score[far[k]])
            back[node[:m] + left] = total
        counts = np.zeros(len(self.keys))
        for n, arc in enumerate(arcs, 1):
            at = np.flatnonzero(arc >= 0)
            share = np.exp(ahead[at + owner[at]] + self.scores[arc[at]] + back[at + owner[at] + n] - whole[owner[at]])
            counts += np.bincount(arc[at], share, len(counts))
        share = np.exp(ahead[far_from] + far_score + back[far_to] - whole[owner[far_at]])
        return whole + self.end, counts + np.bincount(far_piece, share, len(counts))


def _words(texts: pa.Array):
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets)
    return data, starts, ends, first, span_hashes(data, starts, ends)


def _tally(batches):
    """Each distinct word of a slice of texts, with its count in those to learn from."""
    for batch in slices(batches, "text", 8 << 20, 1 << 16):
        data, starts, ends, first, words = _words(batch.column("text"))
        if not len(words):
            continue
        learned = np.repeat(~np.asarray(batch.column("held_out")), np.diff(first))
        known, at, code = np.unique(words, return_index=True, return_inverse=True)
        sizes = ends[at] - starts[at]
        offsets = np.append(0, np.cumsum(sizes))
        letters = data[np.arange(offsets[-1]) + np.repeat(starts[at] - offsets[:-1], sizes)]
        spelled = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(known.view(np.int64)), spelled, pa.array(np.bincount(code, learned, len(known)).astype(np.int64))],
            ["word", "letters", "times"])


def fit_pieces(words: DataFrame, ranks: dict[bytes, int], turns: int = 3) -> PieceLattice:
    """Fit the pieces to distinct words (``letters``). Only one sum per piece reaches the driver."""
    model = PieceLattice(ranks)

    def expected(batches):
        total, seen = np.zeros(len(model.keys)), 0
        for batch in slices(batches, "letters", 1 << 20, 1 << 17):
            total += model.run(batch.column("letters"), expect=True)[1]
            seen += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(total))), pa.array(np.append(float(seen), total))], ["piece", "n"])

    for _ in range(turns):
        sums = words.select("letters").mapInArrow(expected, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros(len(model.keys) + 1)
        counts[sums.piece.to_numpy() + 1] = sums.n
        if not counts[0]:
            break
        model.fit(counts[1:] + 0.01, counts[0] / (counts.sum() + 0.01 * len(model.keys)))
    return model


def likelihood(docs: DataFrame, ranks: dict[bytes, int], discount: float = 0.6, common: int = 100_000) -> DataFrame:
    """Scores for every row of ``docs`` (``doc_id``, ``text``, ``held_out``), learned from those not held out.

    The scores of the ``common`` most frequent words go to all tasks. Rarer words are joined.
    """
    docs = docs.select("doc_id", "text", "held_out")
    words = materialize(
        docs.select("text", "held_out").mapInArrow(_tally, "word long, letters binary, times long")
        .groupBy("word", "letters").agg(F.sum("times").alias("times")), "lattice-words")
    sums = words.where("times > 0").agg(F.sum("times").alias("n"), F.count("*").alias("kinds")).first()
    texts = docs.where("not held_out").count()
    total, kinds = (sums["n"] or 0) + texts, sums["kinds"] + (texts > 0)
    model = fit_pieces(words.where("times > 0"), ranks)

    def scored(batches):
        for batch in slices(batches, "letters", 1 << 20, 1 << 17):
            times = batch.column("times").to_numpy()
            free = model.run(batch.column("letters"))[0]
            if total:
                own = np.log(np.maximum(times - discount, 0) / total, out=np.full(len(times), -np.inf), where=times > 0)
                free = np.logaddexp(own, free + math.log(discount * kinds / total))
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("times"), pa.array(free / math.log(10)),
                 pa.array(np.log10((times + 0.5) / (total + 0.5 * (kinds + 1))))], ["word", "times", "score", "base"])

    table = materialize(words.mapInArrow(scored, "word long, times long, score double, base double"), "lattice-scores")
    steps = table.groupBy("times").agg(F.count("*").alias("n")).orderBy(F.desc("times")).limit(common).toPandas()
    enough = steps.times[steps.n.cumsum() <= common]
    least = max(int(enough.min()), 1) if len(enough) else 2**62
    top = table.where(F.col("times") >= least).toPandas().sort_values("word")
    known, score, base = top.word.to_numpy(), top.score.to_numpy(), top.base.to_numpy()
    end_score = math.log10(max(texts - discount, 0.5) / max(total, 1))
    end_base = math.log10((texts + 0.5) / (total + 0.5 * (kinds + 1)))

    def parts(batches):
        """One row for a text's end and common words, and one for each other word, not yet scored."""
        for batch in slices(batches, "text", 4 << 20, 1 << 15):
            *_, first, found = _words(batch.column("text"))
            found, of = found.view(np.int64), np.repeat(np.arange(batch.num_rows), np.diff(first))
            at = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
            easy = known[at] == found if len(known) else np.zeros(len(found), bool)
            sums = [np.bincount(of[easy], v[at[easy]] if len(known) else None, batch.num_rows) for v in (score, base)]
            rest, rest_of = found[~easy], of[~easy]
            keys, n = batch.column("row_key"), batch.num_rows
            none = np.zeros(len(rest))
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([keys, keys.take(pa.array(rest_of))]),
                pa.concat_arrays([batch.column("doc_id"), pa.nulls(len(rest), batch.column("doc_id").type)]),
                pa.concat_arrays([batch.column("held_out"), pa.nulls(len(rest), pa.bool_())]),
                pa.concat_arrays([keys, pa.array(rest)]),
                pa.array(np.append(np.zeros(n, np.int64), np.ones(len(rest), np.int64))),
                pa.array(np.append(np.diff(first) + 1, none).astype(np.int64)),
                pa.array(np.append(np.bincount(of[easy], minlength=n) + (texts > 0), none).astype(np.int64)),
                pa.array(np.append(sums[0] + end_score, none)), pa.array(np.append(sums[1] + end_base, none))],
                ["row_key", "doc_id", "held_out", "word", "open", "n_tokens", "n_known", "score", "base"])

    # Equal rows share a key and get equal scores: their sums are divided by their number.
    looked_up = docs.select(F.xxhash64("doc_id", "text", "held_out").alias("row_key"), "doc_id", "held_out", "text").mapInArrow(
        parts, f"row_key long, doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, word long, open long, "
               "n_tokens long, n_known long, score double, base double").alias("p") \
        .join(table.where(F.col("times") < least).alias("t"), F.col("p.word") == F.col("t.word"), "left")
    is_open = F.col("open") > 0
    scores = looked_up.groupBy("row_key").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.count_if(~is_open).alias("copies"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(is_open & (F.col("times") > 0), 1).otherwise(0)).alias("n_known"),
        F.sum(F.when(is_open, F.col("t.base")).otherwise(F.col("p.base"))).alias("base_score"),
        F.sum(F.when(is_open, F.col("t.score")).otherwise(F.col("p.score"))).alias("score"))
    one = [(F.col(c) / F.col("copies")).cast(kind).alias(c) for c, kind in
           (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double"))]
    return scores.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "doc_id", "held_out", *one[:2], F.lit(total).cast("long").alias("train_tokens"), *one[2:])


def document_likelihood(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """The log-probability of every document, learned from four of five folds of ids."""
    held_out = F.coalesce(fold("doc_id", 5) == 1, F.lit(False))
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", held_out.alias("held_out"))
    return likelihood(docs, read_ranks(vocabulary_dir))
