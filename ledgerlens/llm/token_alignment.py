"""Which tokens of one tokenizer stand for which of another, and how common each pairing is.

Both tokenizers cut the same bytes: a space and the text. Where a token of A and one of B end at the
same byte, a group ends. Every A token of a group is linked to every B token of it.

Token ends are merged like two sorted lists. Diagonals through the merge, found by binary search, cut
it into pieces of equal work that know nothing of each other; each emits the common ends it meets, and
these, put in order, bound the groups. No token of either tokenizer crosses from a visible character
to a space, so each different stretch between two such places is encoded and merged once per block of
texts, however often it occurs.

How many documents hold a pair is counted over the whole corpus. Texts are handled in blocks; a block
asks for the counts of its different pairs, not once per document, so the shuffles stay small.

A text that is null or empty, or that a tokenizer can't give back byte for byte, has no tokens: its
numbers are 0 and its groups are ''. Repeated rows are documents of their own. A row without an id
keeps its numbers. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.textarrays import slices, span_hashes, text_bytes
from ledgerlens.llm.vocabulary import SPLIT
from ledgerlens.sources.tables import table_path
from ledgerlens.sources.workspace import materialize

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
PIECE_WIDTH = 64
BLOCK_BYTES = 4 << 20
#: So many stretches are encoded at once.
RUN = 1000
#: A pair is one number: the id of A above these bits, the id of B in them.
B_BITS = 32


def byte_alphabet() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


def _flat(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All pieces' bytes in a row, and where each begins (one more entry than pieces)."""
    return np.frombuffer(b"".join(pieces), np.uint8), np.append(0, np.cumsum([len(p) for p in pieces])).astype(np.int64)


class Tokenizers:
    """Both tokenizers, from files sent to the tasks and built where they are first used."""

    def __init__(self, byte_file: bytes, piece_file: bytes):
        self.files = byte_file, piece_file

    @classmethod
    def read(cls, folder: str | None = None) -> Tokenizers:
        """From ``folder`` or else the one that TOKENIZER_DIR names."""
        folder = Path(folder or os.environ["TOKENIZER_DIR"])
        return cls((folder / BYTE_VOCABULARY).read_bytes(), (folder / PIECE_VOCABULARY).read_bytes())

    def __getstate__(self):
        return {"files": self.files}

    @cached_property
    def names(self) -> dict[bytes, int]:
        """The tokens of A, but for the special ones, whose strings are plain text."""
        letters, found = byte_alphabet(), json.loads(self.files[0])
        special = {t["content"] for t in found["added_tokens"]}
        return {bytes(letters[c] for c in name): i for name, i in found["model"]["vocab"].items() if name not in special}

    @cached_property
    def a(self):
        """Merges were numbered in the order in which they apply, so the ids are their ranks."""
        import tiktoken

        return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=self.names, special_tokens={})

    @cached_property
    def b(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.files[1])

    @cached_property
    def a_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        by_id = {i: name for name, i in self.names.items()}
        return _flat([by_id.get(i, b"") for i in range(max(by_id) + 1)])

    @cached_property
    def b_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        def piece(i: int) -> bytes:
            name = self.b.id_to_piece(i)
            return bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
        return _flat([piece(i) for i in range(self.b.get_piece_size())])

    def encode_a(self, text: str) -> list[int]:
        return self.a.encode_ordinary(text)

    def encode_b(self, text: str) -> list[int]:
        """Of a text that begins with a space, which the tokenizer adds itself, but not to nothing."""
        return self.b.encode(text[1:]) or [self.b.piece_to_id("▁")]

    @cached_property
    def written(self) -> tuple[np.ndarray, np.ndarray]:
        """Every id as text with a sign behind it, for either tokenizer."""
        return _flat([b"%d," % i for i in range(max(len(self.a_bytes[1]), len(self.b_bytes[1])))])


def blank_before(data: np.ndarray) -> np.ndarray:
    """Whether the character before each byte, and before the end, may be white space. Some rare signs
    count as such, which only makes a stretch longer."""
    padded = np.append(np.zeros(3, np.uint8), data)
    last, second, third = padded[2:], padded[1:-1], padded[:-2]
    return ((last <= 0x20) | ((second == 0xC2) & ((last == 0x85) | (last == 0xA0)))
            | ((third == 0xE2) & ((second == 0x80) | (second == 0x81)))
            | ((third == 0xE1) & ((second == 0x9A) | (second == 0xA0))) | ((third == 0xE3) & (second == 0x80)))


def stretch_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts (each begins with a space) may be cut: at their start, and at a space after a
    visible character."""
    start = (data == 0x20) & ~blank_before(data)[:-1]
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(start)


def spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...``, ``counts[i]`` numbers for every i, in a row."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(first - before, counts)


def common_ends(a: np.ndarray, b: np.ndarray, width: int = PIECE_WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and in ``b``, both ascending, of every value that they share.

    Piece k merges elements ``k * width`` up to ``(k + 1) * width``. All pieces advance together, one
    element a step.
    """
    total = len(a) + len(b)
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    diagonal = np.arange(0, total, width)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        ahead = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - 1 - middle, 0, len(b) - 1)])
        low, high = np.where(ahead, middle + 1, low), np.where(open_ & ~ahead, middle, high)
    i, j = low, diagonal - low
    a_end, b_end = np.append(a, np.iinfo(np.int64).max), np.append(b, np.iinfo(np.int64).max)
    met, at = np.zeros((len(diagonal), width), bool), np.zeros((len(diagonal), width, 2), np.int64)
    for step in range(width):
        from_a = a_end[i] <= b_end[j]
        # Of two equal ends that of A comes first, so the end before this one in A tells, whichever piece took it.
        met[:, step] = ~from_a & (i > 0) & (a_end[i - 1] == b_end[j])
        at[:, step, 0], at[:, step, 1] = i - 1, j
        i, j = np.minimum(i + from_a, len(a)), np.minimum(j + ~from_a, len(b))
    met.reshape(-1)[total:] = False
    found = at[met]
    return found[:, 0], found[:, 1]


class Stretches:
    """The tokens, groups and links of different stretches; ``good`` ones come back byte for byte."""

    def __init__(self, data: np.ndarray, sizes: np.ndarray, tools: Tokenizers):
        self.tools, self.good = tools, np.ones(len(sizes), bool)
        bounds = np.append(0, np.cumsum(sizes))
        # Stretches are encoded many at a time. Behind white space, though, a text has to end.
        ends = np.flatnonzero(blank_before(data)[bounds[1:]]) + 1
        runs = np.unique(np.concatenate([np.arange(0, len(sizes), RUN), ends, [len(sizes)]]))
        ids = [], []
        for first, last in zip(runs, runs[1:]):
            self._encode(data, bounds, int(first), int(last), ids)
        self.a, self.b = (np.concatenate([np.zeros(0, np.int64), *found]) for found in ids)
        ends_a, ends_b = (np.cumsum(np.diff(first)[i]) for i, (_, first) in ((self.a, tools.a_bytes), (self.b, tools.b_bytes)))
        last_a, last_b = common_ends(ends_a, ends_b)
        self.n_a, self.n_b = (np.diff(last, prepend=-1) for last in (last_a, last_b))
        self.first_a, self.first_b = last_a + 1 - self.n_a, last_b + 1 - self.n_b
        bounds = np.cumsum(np.where(self.good, sizes, 0))
        self.group_end = np.searchsorted(ends_a[last_a], bounds, side="right")
        self.n_groups = np.diff(self.group_end, prepend=0)
        self.tokens_a, self.tokens_b = (np.diff(np.searchsorted(e, bounds, side="right"), prepend=0) for e in (ends_a, ends_b))
        self._link()

    def _encode(self, data, bounds, first: int, last: int, ids: tuple[list, list]) -> None:
        """Add the tokens of some stretches; if they don't give the bytes back, find out which ones."""
        whole = data[bounds[first]:bounds[last]]
        text, found = whole.tobytes().decode(), []
        for encode, (known, begin) in ((self.tools.encode_a, self.tools.a_bytes), (self.tools.encode_b, self.tools.b_bytes)):
            found.append(np.array(encode(text), np.int64))
            if not np.array_equal(whole, known[spread(begin[found[-1]], np.diff(begin)[found[-1]])]):
                if last - first == 1:
                    self.good[first] = False
                else:
                    self._encode(data, bounds, first, (first + last) // 2, ids)
                    self._encode(data, bounds, (first + last) // 2, last, ids)
                return
        for all_, new in zip(ids, found):
            all_.append(new)

    def _link(self) -> None:
        """``pair``: the different pairs in order. ``link``: the place there of every link, by stretch."""
        links = self.n_a * self.n_b
        place = spread(np.zeros(len(links), np.int64), links)
        wide = np.repeat(self.n_b, links)
        codes = (self.a[np.repeat(self.first_a, links) + place // wide] << B_BITS) | self.b[np.repeat(self.first_b, links) + place % wide]
        self.pair, self.link = np.unique(codes, return_inverse=True)
        upto = np.append(0, np.cumsum(links))
        self.link_first = upto[self.group_end - self.n_groups]
        self.n_links = upto[self.group_end] - self.link_first

    def written(self) -> list[bytes]:
        """The groups of each stretch as text, with a ``;`` behind each."""
        known, begin = self.tools.written
        order = np.zeros(len(self.a) + len(self.b), np.int64)
        order[np.arange(len(self.a)) + np.repeat(self.first_b, self.n_a)] = self.a
        order[np.arange(len(self.b)) + np.repeat(self.first_a + self.n_a, self.n_b)] = self.b
        lengths = np.diff(begin)[order]
        upto, text = np.append(0, np.cumsum(lengths)), known[spread(begin[order], lengths)]
        last_a, last_b = self.first_a + self.n_a + self.first_b, self.first_a + self.n_a + self.first_b + self.n_b
        text[upto[last_a] - 1], text[upto[last_b] - 1] = ord("|"), ord(";")
        bounds, text = upto[np.append(0, last_b)[np.append(0, self.group_end)]].tolist(), text.tobytes()
        return [text[a:b] for a, b in zip(bounds, bounds[1:])]


def _lists(counts: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values))


def _align(tools: Tokenizers, digest: bool):
    """Per text its numbers and pairs (as places in the block's list), and per block that list."""
    def align(batches):
        for batch in slices(batches, "text", BLOCK_BYTES, 1 << 14):
            texts = batch.column("text")
            texts = pc.if_else(pc.greater(pc.fill_null(pc.binary_length(texts), 0), 0), pc.binary_join_element_wise(" ", texts, ""), "")
            data, offsets = text_bytes(texts)
            starts = stretch_starts(data, offsets)
            ends = np.append(starts[1:], len(data))[:len(starts)]
            _, first, kind = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            sizes = (ends - starts)[first]
            units = Stretches(data[spread(starts[first], sizes)], sizes, tools)
            of = np.searchsorted(offsets, starts, side="right") - 1
            bad = np.zeros(batch.num_rows, bool)
            bad[of[~units.good[kind]]] = True
            kind, of = kind[~bad[of]], of[~bad[of]]

            def total(numbers):
                return np.bincount(of, numbers[kind], batch.num_rows).astype(np.int64)

            # Each different stretch of a text brings its links as often as it occurs there.
            held, times = np.unique(of * max(len(units.good), 1) + kind, return_counts=True)
            text, unit = held // max(len(units.good), 1), held % max(len(units.good), 1)
            n = units.n_links[unit]
            codes = np.repeat(text, n) * max(len(units.pair), 1) + units.link[spread(units.link_first[unit], n)]
            held, back = np.unique(codes, return_inverse=True)
            times = np.bincount(back, np.repeat(times, n), len(held)).astype(np.int32)
            text, at = held // max(len(units.pair), 1), (held % max(len(units.pair), 1)).astype(np.int32)

            written, upto = units.written(), np.searchsorted(of, np.arange(batch.num_rows + 1))
            names = kind.tolist()
            groups = [b"".join([written[k] for k in names[a:b]])[:-1] for a, b in zip(upto, upto[1:])]
            groups = [hashlib.sha256(g).hexdigest() if g and digest else g.decode() for g in groups]
            block = uuid.uuid4().hex
            rows = pa.RecordBatch.from_pydict({
                "block": pa.array([block] * batch.num_rows), "doc_id": batch.column("doc_id"),
                "n_a": total(units.tokens_a), "n_b": total(units.tokens_b), "n_groups": total(units.n_groups),
                "n_links": total(units.n_links), "groups": pa.array(groups, pa.string()),
                "at": _lists(np.bincount(text, minlength=batch.num_rows), at),
                "times": _lists(np.bincount(text, minlength=batch.num_rows), times),
                "pairs": pa.nulls(batch.num_rows, pa.list_(pa.int64()))})
            yield rows
            documents = np.bincount(at, minlength=len(units.pair)).astype(np.int32)
            own = {"block": pa.array([block]), "times": _lists(np.array([len(documents)]), documents),
                   "pairs": _lists(np.array([len(units.pair)]), units.pair)}
            yield pa.RecordBatch.from_arrays(
                [own.get(f.name, pa.nulls(1, f.type)) for f in rows.schema], rows.schema.names)
    return align


def _sum_counts(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Look up each text's pairs among the counts of its block."""
    place = counts.column("place").to_numpy()
    number, highest = np.zeros(len(place), np.int64), np.zeros(len(place), bool)
    number[place], highest[place] = counts.column("documents").to_numpy(), counts.column("highest").to_numpy()
    at, times = (texts.column(c).combine_chunks() for c in ("at", "times"))
    bounds = np.append(0, np.cumsum(np.asarray(at.value_lengths())))
    at, times = np.asarray(at.flatten()), np.asarray(times.flatten()).astype(np.int64)

    def total(values):
        return pa.array(np.diff(np.append(0, np.cumsum(times * values[at]))[bounds]))
    same = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]
    return pa.table([texts.column(c) for c in same] + [total(highest), total(number)], [*same, "n_best", "count_sum"])


def aligned_tokens(docs: DataFrame, tools: Tokenizers, digest: bool = False) -> DataFrame:
    """Per row ``doc_id``, its tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, the ``groups`` as
    text (``a1,a2|b1;a3|b2``), ``n_best``, the links whose pair is held by as many documents as any pair
    of their A token, and ``count_sum``, those numbers of documents summed over the links. With ``digest``,
    ``groups`` holds the SHA-256 of that text, which is about twice as long as the document."""
    kind = dict(docs.dtypes)["doc_id"]
    numbers = "n_a long, n_b long, n_groups long, n_links long"
    found = materialize(
        docs.select("doc_id", "text").mapInArrow(
            _align(tools, digest), f"block string, doc_id {kind}, {numbers}, groups string, at array<int>, times array<int>, pairs array<long>"),
        "token-groups")
    held = found.where("pairs is not null").select(
        F.col("block").alias("asking"), F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "p")) \
        .select("asking", "place", F.col("p.pairs").alias("pair"), F.col("p.times").alias("documents"))
    counts = held.groupBy("pair").agg(F.sum("documents").alias("documents")) \
        .withColumn("a", F.shiftright("pair", B_BITS))
    highest = counts.groupBy("a").agg(F.max("documents").alias("most"))
    counts = materialize(
        counts.join(highest, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("highest")), "token-pairs")
    asked = held.drop("documents").join(counts, "pair").select("asking", "place", "documents", "highest")
    texts = found.where("pairs is null").select("block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "at", "times")
    return texts.groupBy("block").cogroup(asked.groupBy("asking")).applyInArrow(
        _sum_counts, f"doc_id {kind}, {numbers}, groups string, n_best long, count_sum long")


def token_links(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document, and how common their pairs are."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return aligned_tokens(docs, Tokenizers.read(tokenizer_dir), digest=True).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
