"""Near-duplicate embeddings by lattice hashing.

Random projections take a vector to 8 dimensions, several times over. There it belongs to the cell
of its nearest E8 lattice point, and it also visits the neighbouring cells it is closest to. Vectors
of one label that meet in a cell are compared by cosine, in double precision.

Vectors that are null, zero, or hold a null or a non-finite number link with nothing, and so do
those without a label. Vectors of different lengths never meet. Equal vectors of one label are one
node of the graph and link with each other. Repeated ids are separate rows. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.textarrays import mix
from ledgerlens.sources.tables import table_path
from ledgerlens.sources.workspace import materialize

TABLES, SCALE, PROBES = 12, 0.8, 4
#: The shortest vectors of E8, doubled: two entries of 2 apart from sign, or eight of 1 with an even number of minus signs.
_PAIRS = [s * np.eye(8, dtype=int)[i] * 2 + t * np.eye(8, dtype=int)[j] * 2
          for i in range(8) for j in range(i) for s in (1, -1) for t in (1, -1)]
_HALVES = [1 - 2 * np.array([n >> k & 1 for k in range(8)]) for n in range(256) if n.bit_count() % 2 == 0]
NEIGHBOURS = np.array(_PAIRS + _HALVES)


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each row, doubled so that it is whole.

    E8 is all whole vectors of even sum and the same moved by a half. For either part, round, and
    where the sum is odd, round the entry that was closest to the border the other way.
    """
    def even(y):
        near = np.rint(y)
        off = y - near
        worst = np.abs(off).argmax(axis=1)
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        near[odd, worst[odd]] += np.where(off[odd, worst[odd]] < 0, -1, 1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return (2 * np.where(closer[:, None], whole, half)).astype(np.int64)


def _unit(vectors: pa.Array) -> np.ndarray:
    x = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(tables: int, scale: float, probes: int, seed: int):
    def cells(batches):
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                unit = _unit(rows.column("embedding"))
                for table in range(tables):
                    turn = np.random.default_rng([seed, table]).standard_normal((int(size), 8)) * scale
                    x = unit @ turn
                    own = nearest_point(x)
                    ahead = (2 * x - own) @ NEIGHBOURS.T
                    visited = np.argpartition(-ahead, probes, axis=1)[:, :probes]
                    at = np.concatenate([own[:, None], own[:, None] + NEIGHBOURS[visited]], axis=1)
                    key = np.full(at.shape[:2], (int(size) << 8) + table + 1, np.uint64)
                    for k in range(8):
                        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + at[:, :, k].astype(np.uint64))
                    home = np.zeros(key.shape, bool)
                    home[:, 0] = True
                    many = pa.array(np.repeat(np.arange(len(own)), probes + 1))
                    yield pa.RecordBatch.from_arrays(
                        [*[rows.column(c).take(many) for c in ("node", "label", "embedding")],
                         pa.array(key.reshape(-1).view(np.int64)), pa.array(home.reshape(-1))],
                        ["node", "label", "embedding", "cell", "home"])
    return cells


def _search(least: float):
    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, home = table.column("node").to_numpy(), np.asarray(table.column("home"))
        unit, found = _unit(table.column("embedding").combine_chunks()), [np.zeros((0, 2), np.int64)]
        at_home = np.flatnonzero(home)
        for start in range(0, len(node), 1024):
            a, b = np.nonzero(unit[start:start + 1024] @ unit[at_home].T >= least)
            found.append(np.stack([node[a + start], node[at_home[b]]], axis=1))
        pairs = np.sort(np.concatenate(found), axis=1)
        pairs = np.unique(pairs[pairs[:, 0] < pairs[:, 1]], axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return search


def near_vectors(vectors: DataFrame, least: float = 0.93, tables: int = TABLES, scale: float = SCALE,
                 probes: int = PROBES, seed: int = 5, block: int = 4096) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row (``vec_id``, ``embedding``, ``label``).

    A cell with more than ``block`` rows is cut; every two of its blocks meet in one task.
    """
    values = F.col("embedding")
    fine = (F.col("label").isNotNull() & values.isNotNull() & F.exists(values, lambda x: x != 0)
            & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = materialize(vectors.select(
        "vec_id", "label", "embedding", F.when(fine, F.xxhash64("label", "embedding")).alias("node")), "lattice-rows")
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least_id"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    cells = materialize(nodes.select("node", "label", "embedding").mapInArrow(
        _cells(tables, scale, probes, seed),
        f"node long, label {types['label']}, embedding {types['embedding']}, cell long, home boolean"), "lattice-cells")
    sizes = cells.groupBy("label", "cell").agg(F.count("*").alias("n"), F.max("home").alias("lived_in")) \
        .where("n > 1 and lived_in").select("label", "cell", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    links = materialize(
        cells.join(sizes, ["label", "cell"])
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "embedding", "home", "label", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .groupBy("label", "cell", "low", "high").applyInArrow(_search(least), "a long, b long").distinct(), "lattice-links")
    known = materialize(nodes.select("node", "copies", "least_id"), "lattice-nodes")
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
    linked = both.join(known.select(F.col("node").alias("other"), "copies"), "other").groupBy("node").agg(F.sum("copies").alias("others"))
    joined = known.join(linked, "node", "left").join(components(links), "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    ids = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = joined.join(ids, "component").select(
        "node", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    return rows.select("vec_id", "node").join(found, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label whose cosine is 0.93 or more, counted and grouped."""
    return near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
