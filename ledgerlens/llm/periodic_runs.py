"""Stretches of text that repeat themselves: runs of words with a period.

A run is a stretch of consecutive words with smallest period q, at least ``max(least, 2 * q)`` words
long, that neither neighbour extends. Words of a run after its first q repeat earlier ones.

The words of a stretch go into a suffix automaton. Its suffix links form a tree, in which the path
from the root to a prefix holds that prefix's suffixes. The tree is kept as link-cut paths, each of one
colour: where its suffixes ended last. Appending a word colours its path anew and meets the old
colours on the way. A suffix of length n that ended d words earlier, with d no more than n, is a square
of period d, and n + d words back from here the period begins. The same begin and period seen again
extend the run.

Every word of a run lies in a gram of ``least // 2`` words that occurs twice in the run. So only
stretches covered by such repeated grams go into an automaton; most texts have none.

A null text has no words and stays null. Repeated rows get equal results. An empty table gives no
rows. An automaton takes up to about a kilobyte a word, for one stretch at a time.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.textarrays import gram_hashes, mix, slices, span_hashes, text_bytes, within_text, word_bounds

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's longest lengths and links by state, and the state of every prefix."""
    size, link, step, prefixes, last = [0], [-1], [{}], [], 0
    for word in words:
        new, p = len(size), last
        size.append(size[last] + 1)
        link.append(0)
        step.append({})
        while p >= 0 and word not in step[p]:
            step[p][word] = new
            p = link[p]
        if p >= 0:
            q = step[p][word]
            if size[q] > size[p] + 1:
                copy = len(size)
                size.append(size[p] + 1)
                link.append(link[q])
                step.append(dict(step[q]))
                while p >= 0 and step[p].get(word) == q:
                    step[p][word] = copy
                    p = link[p]
                link[q] = q = copy
            link[new] = q
        prefixes.append(new)
        last = new
    return size, link, prefixes


class Paths:
    """A rooted tree as paths of one colour each, held in splay trees; only their tops know the colour."""

    def __init__(self, parent: list[int]):
        # Node n is kept at n + 1, so that 0 is none.
        count = len(parent) + 1
        self.above = [0, *[p + 1 for p in parent]]
        self.left, self.right, self.colour = [0] * count, [0] * count, [0] * count

    def _rotate(self, x: int, p: int, g: int) -> None:
        """Lift ``x`` over ``p``, which is below ``g``."""
        above, left, right = self.above, self.left, self.right
        if left[p] == x:
            child = left[p] = right[x]
            right[x] = p
        else:
            child = right[p] = left[x]
            left[x] = p
        if child:
            above[child] = p
        above[p], above[x] = x, g
        if left[g] == p:
            left[g] = x
        elif right[g] == p:
            right[g] = x

    def _splay(self, x: int) -> None:
        """Bring ``x`` to the top of its path's tree."""
        above, left, right = self.above, self.left, self.right
        while (p := above[x]) and (left[p] == x or right[p] == x):
            g, top = above[p], p
            if g and (left[g] == p or right[g] == p):
                top = g
                if (left[g] == p) == (left[p] == x):
                    self._rotate(p, g, above[g])
                else:
                    self._rotate(x, p, g)
                p = above[x]
            self.colour[x] = self.colour[top]
            self._rotate(x, p, above[p])

    def recolour(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Colour the path from the root to ``node``; return the old colours met, each with its lowest node."""
        met, x, below = [], node + 1, 0
        while x:
            self._splay(x)
            old, rest = self.colour[x], self.right[x]
            self.colour[rest], self.right[x] = old, below
            if old:
                met.append((x - 1, old))
            below, x = x, self.above[x]
        self.colour[below] = colour
        return met


def runs_of(words: list[int]) -> dict[tuple[int, int], int]:
    """The end of every run of at least two periods, by its first word and period."""
    size, link, prefixes = suffix_links(words)
    paths, found = Paths(link), {}
    for end, node in enumerate(prefixes, 1):
        for low, before in paths.recolour(node, end):
            if size[low] >= end - before:
                found[before - size[low], end - before] = end
    return found


def repeated_stretches(words: np.ndarray, first: np.ndarray, gram: int) -> np.ndarray:
    """First word, end and text of the stretches covered by grams that occur twice in the same stretch."""
    hashes = gram_hashes(words, gram)
    at, part = within_text(first, gram)
    text = part
    while len(at):
        keys = mix(hashes[at] ^ mix(part.astype(np.uint64)))
        _, back, times = np.unique(keys, return_inverse=True, return_counts=True)
        again = times[back] > 1
        if again.all():
            break
        at, text = at[again], text[again]
        part = np.cumsum((np.diff(at, prepend=0) > gram) | (np.diff(text, prepend=0) > 0))
    new = np.flatnonzero(np.diff(part, prepend=-1))
    last = np.append(new[1:], len(at))[:len(new)] - 1
    return np.stack([at[new], at[last] + gram, text[new]], axis=1)


def _find(least: int):
    def find(batches):
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends, first = word_bounds(data, offsets)
            words = span_hashes(data, starts, ends)
            runs = [[] for _ in range(batch.num_rows)]
            for a, b, text in repeated_stretches(words, first, max(least // 2, 1)).tolist():
                names = np.unique(words[a:b], return_inverse=True)[1].tolist()
                runs[text] += [{"start": int(a + start - first[text]), "length": end - start, "period": period}
                               for (start, period), end in runs_of(names).items() if end - start >= least]
            counts, kept = np.diff(first), []
            for text, found, count in zip(batch.column("text"), runs, counts.tolist()):
                split = (text.as_py() or "").encode().split()
                if found:
                    found.sort(key=lambda r: (r["start"], r["period"]))
                    edges = np.zeros(count + 1, np.int64)
                    for r in found:
                        edges[r["start"] + r["period"]] += 1
                        edges[r["start"] + r["length"]] -= 1
                    split = compress(split, np.cumsum(edges[:-1]) == 0)
                kept.append(b" ".join(split) if text.is_valid else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(runs, RUNS), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "kept"])
    return find


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` (structs of ``start``, ``length`` and ``period`` in words, by start
    and period) and ``kept``, the words that repeat nothing in their run, for every row."""
    return docs.select("doc_id", "text").mapInArrow(
        _find(least), f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, "
                      "runs array<struct<start:long,length:long,period:long>>, kept string")
