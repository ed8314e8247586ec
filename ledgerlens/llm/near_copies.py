"""Near-copies of documents by fast similarity sketching, banding and exact verification.

A document is the set of its distinct 5-word shingles, ASCII letters lower-cased; one with fewer
words is its whole word sequence. Sketching throws every shingle into a random coordinate and keeps
the least in each. Coordinates left empty are filled in further rounds, in the end one coordinate
per round, so each one fills. Documents that agree on all coordinates of a band are candidates.

Documents joined by candidates form families, and each family is searched for links: a document is
compared only with those that share one of its rarest shingles, and not with those it is already
connected to. So no pairs are listed, and every connection between different texts is kept. A large
family is cut into blocks that are searched two at a time, by different tasks.

A null text, or one without words, has no shingles and links with nothing. Equal sets are one node
of the graph, however many documents share it. Repeated rows and ids are allowed. An empty table
gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.textarrays import (LOWER, gram_hashes, mix, slices, span_hashes, text_bytes, within_text,
                                       word_bounds)
from ledgerlens.sources.tables import table_path
from ledgerlens.sources.workspace import materialize

SHINGLE_WORDS = 5
BANDS, ROWS = 45, 8
FULL = np.uint64(2**64 - 1)


def shingle_sets(texts: pa.Array, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts, in order within each, and where each text's begin."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets)
    words = span_hashes(data, starts, ends)
    at, of = within_text(first, n)
    hashes = gram_hashes(words, n)[at]
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < n))
    if len(short):
        whole = [mix(gram_hashes(words[first[k]:first[k + 1]], int(first[k + 1] - first[k])) + np.uint64(first[k + 1] - first[k]))
                 for k in short]
        hashes, of = np.append(hashes, np.concatenate(whole)), np.append(of, short)
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.ones(len(of), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
    return hashes[new], np.searchsorted(of[new], np.arange(len(texts) + 1))


def sketch(hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` coordinates per set; two sets agree on each with their Jaccard similarity.

    A value from an earlier round is always smaller than one from a later round.
    """
    counts = np.diff(first)
    out = np.full((len(counts), size), FULL)
    open_sets, of = np.flatnonzero(counts > 0), np.repeat(np.arange(len(counts)), counts)
    values = hashes
    for turn in range(2 * size):
        if len(open_sets) < len(counts):
            chosen = np.zeros(len(counts), bool)
            chosen[open_sets] = True
            keep = chosen[of]
            values, of = values[keep], of[keep]
        if not len(values):
            break
        drawn = mix(values + np.uint64((turn + 1) * 0xD6E8FEB86659FD93 % 2**64))
        place = (drawn % np.uint64(size)).astype(np.int64) if turn < size else np.int64(turn - size)
        rank = (np.uint64(turn) << np.uint64(48)) | (mix(drawn) >> np.uint64(16))
        np.minimum.at(out.reshape(-1), of * size + place, rank)
        open_sets = open_sets[(out[open_sets] == FULL).any(axis=1)]
        if not len(open_sets):
            break
    return out


def _sketches(batches):
    """The set's hash as node, its size, and one key per band."""
    for batch in slices(batches, "text"):
        ids = [c for c in batch.schema.names if c != "text"]
        hashes, first = shingle_sets(batch.column("text"))
        sizes = np.diff(first)
        rows = sketch(hashes, first, BANDS * ROWS).reshape(-1, BANDS, ROWS)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2]).copy()
        for k in range(ROWS):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
        total = np.append(np.uint64(0), np.cumsum(mix(hashes), dtype=np.uint64))
        node = mix(total[first[1:]] - total[first[:-1]] + sizes.astype(np.uint64))
        some = sizes > 0
        offsets = np.append(0, np.cumsum(some * BANDS)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            *[batch.column(c) for c in ids], pa.array(node.view(np.int64), mask=~some), pa.array(sizes.astype(np.int64)),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[some].reshape(-1).view(np.int64)))],
            [*ids, "node", "n_shingles", "bands"])


def _sets(batches):
    """The shingles of each node. Repeated rows come one after the other, and the first is enough."""
    last = None
    for batch in slices(batches, "text"):
        nodes = batch.column("node").to_numpy()
        new = np.append(nodes[0] != last, nodes[1:] != nodes[:-1])
        last, batch = nodes[-1], batch.filter(pa.array(new))
        hashes, first = shingle_sets(batch.column("text"))
        yield pa.RecordBatch.from_arrays([
            *[batch.column(c) for c in ("node", "family", "blocks")],
            pa.array([hashes[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())],
            ["node", "family", "blocks", "shingles"])


def similar(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of places in ``sets`` that connect all whose similarity is ``percent`` or more.

    Two such sets share one of the ``n - ceil(n * percent / 100) + 1`` rarest members of each.
    """
    sizes = np.array([len(x) for x in sets])
    _, code, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by_rarity = np.empty(len(counts), np.int64)
    by_rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    coded = [np.sort(x) for x in np.split(by_rarity[code], np.cumsum(sizes)[:-1])]
    root, seen, found = np.arange(len(sets)), {}, []
    for k in np.argsort(sizes, kind="stable"):
        rare = coded[k][:len(coded[k]) + (-percent * len(coded[k])) // 100 + 1].tolist()
        near = {c for r in rare for c in seen.get(r, ()) if root[c] != root[k]}
        for c in near:
            if root[c] == root[k] or 100 * sizes[c] < percent * sizes[k]:
                continue
            shared = len(np.intersect1d(coded[c], coded[k], assume_unique=True))
            if 100 * shared >= percent * (sizes[c] + sizes[k] - shared):
                root[root == root[k]] = root[c]
                found.append((int(c), int(k)))
        for r in rare:
            seen.setdefault(r, []).append(int(k))
    return found


def _search(percent: int):
    def search(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        found = similar([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")], percent)
        at = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[at[:, 0]], "b": nodes[at[:, 1]]})
    return search


def links(docs: DataFrame, sketches: DataFrame, percent: int, block: int = 1 << 21, key: str = "doc_id") -> DataFrame:
    """Verified links (``a``, ``b``) that connect all nodes whose similarity is ``percent`` or more.

    ``key`` is the column that tells the texts of ``docs`` apart; it is never null.
    A family of more than ``block`` shingles is cut; every two of its blocks meet in one task.
    """
    nodes = sketches.where("node is not null").select(key, "node", "n_shingles", "bands").dropDuplicates(["node"])
    bands = nodes.select(F.explode("bands").alias("band"), "node")
    least = bands.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("last")).where("least < last")
    families = components(bands.join(least, "band").select("node", "least"))
    members = nodes.join(families, "node").select(key, "node", "n_shingles", F.col("component").alias("family"))
    sizes = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / block).cast("int").alias("blocks"))
    chosen = materialize(members.join(sizes, "family").select(key, "node", "family", "blocks"), "near-families")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # The texts are dealt by key whatever the size of the other side, so that the cost grows evenly.
    return (
        docs.join(chosen.hint("merge"), key).select("node", "text", "family", "blocks")
        .mapInArrow(_sets, "node long, family long, blocks int, shingles binary")
        .withColumn("own", own).withColumn("other", other)
        .groupBy("family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .applyInArrow(_search(percent), "a long, b long"))


def groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``row_key``, ``doc_id``, ``n_shingles`` and ``component``, the group, for every row of ``docs``.

    ``row_key`` is the hash of id and text, so rows without an id or with the same one stay apart.
    A row that has no shingles has no group.
    """
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    sketches = materialize(docs.mapInArrow(
        _sketches, f"row_key long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, node long, n_shingles long, bands array<long>"),
        "near-sketches")
    joined = components(links(docs, sketches, percent, key="row_key"))
    return sketches.select("row_key", "doc_id", "n_shingles", "node").join(joined, "node", "left") \
        .select("row_key", "doc_id", "n_shingles", F.coalesce("component", "node").alias("component"))


def near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable by links, ``kept`` marks the document that has it.
    """
    member = materialize(groups(docs, percent), "near-groups")
    # Written first, so that Spark can split the join where a group is large.
    least = materialize(
        member.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id")), "near-least")
    return member.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id")).alias("kept"))


def without_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row of each group: the one with the smallest id, and one without an id only if none has any.

    Repeated rows stay once. Rows that have no shingles are no copies of others.
    """
    member = materialize(groups(docs, percent), "near-groups")
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row_key")
    least = materialize(
        member.where("component is not null").groupBy("component").agg(F.min(place)["row_key"].alias("first_key")), "near-least")
    copies = materialize(member.join(least, "component").where("row_key != first_key").select("row_key").distinct(), "near-dropped")
    repeated = materialize(member.groupBy("row_key").agg(F.count("*").alias("n")).where("n > 1").select("row_key"), "near-repeated")
    key = F.xxhash64("doc_id", "text")
    rest = docs.join(copies.hint("merge"), key == copies["row_key"], "left_anti")
    once = rest.join(repeated, key == repeated["row_key"], "left_semi").dropDuplicates(["doc_id", "text"])
    return rest.join(repeated, key == repeated["row_key"], "left_anti").unionByName(once)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose shingle sets are at least 85 % alike."""
    return near_copies(spark.read.parquet(table_path(data_dir, "documents")))
