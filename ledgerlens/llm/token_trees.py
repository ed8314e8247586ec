"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments before white space that follows another character: no token crosses
such a place. A binary tree over the segments holds the characters and tokens below every node. An
edit finds its segments from the root, encodes them again, with their neighbours where the cut
between them no longer holds, and updates the sums above.

A null text is empty and has no tokens. Edits are applied in order, each to the text that the one
before left; they are cut to the text's bounds, and null edits change nothing. Repeated rows are
counted each by itself. An empty table gives no rows.
"""

from __future__ import annotations

import re
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.textarrays import slices
from ledgerlens.llm.vocabulary import SPLIT

SEGMENT = 200
SPACE = " \t\n\r\x0b\x0c"
CUT = re.compile(rf"(?<=\S)(?=[{SPACE}])")
TREE = "struct<chars:array<int>,tokens:array<int>>"


class Encoder:
    """Counts tokens; the vocabulary is built where it is first used."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __getstate__(self):
        return {"ranks": self.ranks}

    @cached_property
    def encoding(self):
        import tiktoken

        return tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    def count(self, text: str) -> int:
        return len(self.encoding.encode_ordinary(text)) if text else 0


def cut(text: str, size: int = SEGMENT) -> list[str]:
    """Segments of at least ``size`` characters, but for the last."""
    parts, start = [], 0
    while len(text) - start > size:
        found = CUT.search(text, start + size)
        if not found:
            break
        parts.append(text[start:found.start()])
        start = found.start()
    return [*parts, text[start:]]


def separate(left: str, right: str) -> bool:
    """Whether no token can cross from one text to the next."""
    return right[0] in SPACE and not left[-1].isspace()


class TokenTree:
    """``chars`` and ``tokens`` hold the root at 1 and the children of node n at 2n and 2n + 1."""

    def __init__(self, segments: list[str], counts: list[int]):
        self.leaves = 1 << (len(segments) - 1).bit_length()
        empty = [0] * (self.leaves - len(segments))
        self.segments = segments + [""] * len(empty)
        self.chars = [0] * self.leaves + [len(s) for s in segments] + empty
        self.tokens = [0] * self.leaves + counts + empty
        for node in range(self.leaves - 1, 0, -1):
            self._add(node)

    @classmethod
    def stored(cls, text: str, chars: list[int], tokens: list[int]) -> TokenTree:
        tree, at = cls.__new__(cls), 0
        tree.leaves, tree.chars, tree.tokens, tree.segments = len(chars) // 2, chars, tokens, []
        for size in chars[tree.leaves:]:
            tree.segments.append(text[at:at + size])
            at += size
        return tree

    def _add(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _leaf(self, place: int) -> tuple[int, int]:
        """The segment that holds a character, and the character's place in it."""
        node = 1
        while node < self.leaves:
            node *= 2
            if place >= self.chars[node] and self.chars[node + 1]:
                place -= self.chars[node]
                node += 1
        return node - self.leaves, place

    def edit(self, start: int, length: int, put: str, encoder: Encoder) -> int:
        """Replace ``length`` characters from ``start`` by ``put``; return how many were encoded again."""
        start = min(max(start, 0), self.chars[1])
        stop = min(start + max(length, 0), self.chars[1])
        (first, head), (last, tail) = self._leaf(start), self._leaf(stop)
        text = self.segments[first][:head] + put + self.segments[last][tail:]
        while last + 1 < self.leaves and not (text and self.segments[last + 1] and separate(text, self.segments[last + 1])):
            last += 1
            text += self.segments[last]
        while first > 0 and not (text and self.segments[first - 1] and separate(self.segments[first - 1], text)):
            first -= 1
            text = self.segments[first] + text
        parts = cut(text)
        counts = [encoder.count(p) for p in parts]
        if len(parts) > last - first + 1:
            others = self.tokens[self.leaves:]
            self.__init__(self.segments[:first] + parts + self.segments[last + 1:], others[:first] + counts + others[last + 1:])
            return len(text)
        spare = last - first + 1 - len(parts)
        changed = range(self.leaves + first, self.leaves + last + 1)
        for leaf, part, count in zip(changed, parts + [""] * spare, counts + [0] * spare):
            self.segments[leaf - self.leaves], self.chars[leaf], self.tokens[leaf] = part, len(part), count
        above = {leaf // 2 for leaf in changed}
        while above != {0}:
            for node in above:
                self._add(node)
            above = {node // 2 for node in above}
        return len(text)


def _schema(docs: DataFrame, more: str) -> str:
    return f"doc_id {dict(docs.dtypes)['doc_id']}, text string, tree {TREE}, n_tokens long{more}"


def _batch(ids: pa.Array, texts: list[str], trees: list[TokenTree], more: dict) -> pa.RecordBatch:
    sums = [pa.array([getattr(t, name) for t in trees], pa.list_(pa.int32())) for name in ("chars", "tokens")]
    return pa.RecordBatch.from_pydict({
        "doc_id": ids, "text": pa.array(texts, pa.string()), "tree": pa.StructArray.from_arrays(sums, ["chars", "tokens"]),
        "n_tokens": pa.array([t.tokens[1] for t in trees], pa.int64()), **more})


def count_tokens(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``text``, ``tree`` and ``n_tokens`` for every row: the state that edits work on."""
    encoder = Encoder(ranks)

    def build(batches):
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            trees = [TokenTree(parts, [encoder.count(p) for p in parts]) for parts in map(cut, texts)]
            yield _batch(batch.column("doc_id"), texts, trees, {})
    return docs.select("doc_id", "text").mapInArrow(build, _schema(docs, ""))


def apply_edits(counted: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The state after each row's ``edits`` (structs of ``start``, ``length`` and ``put``), with
    ``n_encoded``, the characters that had to be encoded again."""
    encoder = Encoder(ranks)

    def change(batches):
        for batch in slices(batches, "text"):
            trees, encoded = [], []
            for row in batch.select(["text", "tree", "edits"]).to_pylist():
                tree = TokenTree.stored(row["text"], row["tree"]["chars"], row["tree"]["tokens"])
                encoded.append(sum(tree.edit(e["start"] or 0, e["length"] or 0, e["put"] or "", encoder) for e in row["edits"] or [] if e))
                trees.append(tree)
            yield _batch(batch.column("doc_id"), ["".join(t.segments) for t in trees], trees, {"n_encoded": pa.array(encoded, pa.int64())})
    return counted.select("doc_id", "text", "tree", "edits").mapInArrow(change, _schema(counted, ", n_encoded long"))
