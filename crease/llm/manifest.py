"""A Merkle manifest of a dataset: one digest that vouches for every row.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of a tree
above them.  Each tree is an append log of digests in the order in which its nodes are
complete (postorder).  Builders take aligned runs of leaves, whose subtrees lie side by
side in the log, so they work apart from each other; their roots are the leaves of the next
layer.  Where a node stands in a log follows from the sizes of the subtrees before it, so
the siblings that prove a row are read by their position, without a search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm.common import one_list
from crease.operators.sequences import with_positions
from crease.session import fresh_path
from crease.sources.tables import stored

# Children of a node, and the layers of nodes that one builder stacks on its leaves.
FANOUT = 2
LAYERS = 12
# Groups are looked up in a broadcast table up to this many (some 20 MB), else by a join.
BROADCAST_GROUPS = 200_000
SIZE = 32
PATH = "array<struct<left:string,right:string>>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 (lower-case hex) of the values: ``-`` for NULL, else their UTF-8 length, ``:`` and the value."""
    text = lambda c: c.cast("string")
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text(c)).cast("string"), F.lit(":"), text(c)), F.lit("-"))
                             for c in columns)), 256)


def widths(leaves: int, height: int, fanout: int = FANOUT) -> list[int]:
    """Nodes on each level of a tree, its leaves first; the last node of a level may have fewer children."""
    return [-(-leaves // fanout ** level) for level in range(height + 1)]


def position(level: int, index: np.ndarray, counts: list[int], fanout: int = FANOUT) -> np.ndarray:
    """Where the nodes ``index`` of a level stand in the log of the tree with ``counts`` nodes per level."""
    below = sum(np.minimum((index + 1) * fanout ** (level - i), counts[i]) for i in range(level + 1))
    above = sum(index // fanout ** (i - level) for i in range(level + 1, len(counts)))
    return below + above - 1


def build_log(leaves: list[bytes], height: int, fanout: int = FANOUT) -> bytes:
    """The log of a tree of the given height over the digests ``leaves``; its root stands last."""
    counts = widths(len(leaves), height, fanout)
    log = np.empty((sum(counts), SIZE), dtype=np.uint8)
    for level in range(height + 1):
        if level:
            names = [x.hex().encode() for x in leaves]
            leaves = [sha256(b"".join(names[i:i + fanout])).digest() for i in range(0, len(names), fanout)]
        log[position(level, np.arange(len(leaves)), counts, fanout)] = np.frombuffer(b"".join(leaves), np.uint8).reshape(-1, SIZE)
    return log.tobytes()


def levels_of(log: bytes, leaves: int, height: int, fanout: int = FANOUT) -> list[list[str]]:
    """The digests on each level of a log's tree, its leaves first."""
    counts, names = widths(leaves, height, fanout), log.hex()
    return [[names[i:i + 2 * SIZE] for i in (position(level, np.arange(n), counts, fanout) * 2 * SIZE).tolist()]
            for level, n in enumerate(counts)]


def siblings(levels: list[list[str]], fanout: int = FANOUT) -> list[list[tuple[str, str]]]:
    """For each leaf what stands left and right of its path on every level but the last."""
    sides = [[("".join(names[i - i % fanout:i]), "".join(names[i + 1:i - i % fanout + fanout])) for i in range(len(names))]
             for names in levels[:-1]]
    return [[on_level[leaf // fanout ** level] for level, on_level in enumerate(sides)] for leaf in range(len(levels[0]))]


def fold(digest: str, path: list[tuple[str, str]]) -> str:
    """The root that a leaf and the siblings on its path give."""
    for left, right in path:
        digest = sha256(f"{left}{digest}{right}".encode()).hexdigest()
    return digest


def _height(leaves: int, fanout: int) -> int:
    """Levels above the leaves of a tree with a single root."""
    height = 0
    while leaves > fanout ** height:
        height += 1
    return height


def _build(fanout: int, layers: int, carried: list[str]):
    """One run of leaves becomes the log of its subtree."""
    def build(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place").combine_chunks()
        n = rows["n"][0].as_py()
        # A tree that fits one builder ends at its root, a part of a larger one at the common height.
        height = min(layers, _height(n, fanout))
        log = build_log([bytes.fromhex(x) for x in rows["digest"].to_pylist()], height, fanout)
        columns = [*map(pa.array, ([key[0].as_py()], [key[1].as_py()], [-(-n // fanout ** layers)], [height], [log], [log[-SIZE:].hex()])),
                   *(one_list(rows[c].chunk(0)) for c in carried)]
        return pa.Table.from_arrays(columns, names=["tree", "run", "n", "height", "log", "digest", *carried])

    return build


def _runs(batch: pa.RecordBatch, fanout: int, carried: list[str]) -> Iterator[tuple]:
    """Of each run its root's group digest, carried values, leaves and their paths to the root of all."""
    for i in range(batch.num_rows):
        value = lambda c: batch.column(c)[i]
        values = [value(c).values for c in carried]
        levels = levels_of(value("log").as_py(), len(values[0]), value("height").as_py(), fanout)
        above = [(step["left"], step["right"]) for step in value("path").as_py()]
        yield value("subroot").as_py(), values, levels[0], [[*own, *above] for own in siblings(levels, fanout)]


def _locate(fanout: int):
    """The runs below each run, with their paths."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        for batch in batches:
            for subroot, (trees, runs), _, paths in _runs(batch, fanout, ["below_tree", "below_run"]):
                steps = pa.array([[{"left": a, "right": b} for a, b in path] for path in paths], kind)
                yield pa.RecordBatch.from_arrays([trees, runs, steps, pa.array([subroot] * len(runs), pa.string())],
                                                 names=["tree", "run", "path", "subroot"])

    return locate


def _verify(fanout: int, root: str, names: list[str]):
    """Every row with its proof and the root that its received values lead to."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for subroot, (ids, received), leaves, paths in _runs(batch, fanout, ["id", "received"]):
                proofs = ["".join(chain.from_iterable(path)) for path in paths]
                folded = [fold(digest, path) for digest, path in zip(received.to_pylist(), paths)]
                same = len(ids)
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(x, pa.string()) for x in (leaves, [subroot] * same, [root] * same, proofs, folded)),
                     pa.array([x == root for x in folded])], names=names)

    return verify


def _stack(leaves: DataFrame, carried: list[str], fanout: int, layers: int) -> list[DataFrame]:
    """Logs over ``leaves(tree, place, n, digest)``, stored layer by layer until every tree has one root."""
    out, spark = [], leaves.sparkSession
    while True:
        kinds = [f"{c} array<{leaves.schema[c].dataType.simpleString()}>" for c in carried]
        runs = (leaves.withColumn("run", F.floor(F.col("place") / fanout ** layers)).groupBy("tree", "run")
                .applyInArrow(_build(fanout, layers, carried),
                              ", ".join(["tree long, run long, n long, height long, log binary, digest string", *kinds])))
        out.append(stored(runs, fresh_path(spark, "manifest")))
        if (out[-1].agg(F.max("n")).first()[0] or 1) == 1:
            return out
        leaves, carried = _next_leaves(out[-1]).withColumn("place", F.col("below_run")), ["below_tree", "below_run"]


def _next_leaves(runs: DataFrame) -> DataFrame:
    return runs.select("tree", "n", "digest", F.col("tree").alias("below_tree"), F.col("run").alias("below_run"))


def verify_rows(docs: DataFrame, columns: list[str], group_col: str = "lang", id_col: str = "doc_id",
                received: dict[str, str] | None = None, fanout: int = FANOUT, layers: int = LAYERS) -> DataFrame:
    """Build the manifest of ``docs`` and check every row against it.

    A leaf is the digest of a row's ``columns``, NULLs included.  The leaves of a group stand
    in the order of their ids (NULL first; rows that share an id in the order of their
    digests), the groups in theirs (NULL first).  ``fanout`` neighbours are hashed together
    until one node is left; a last run may be shorter.  ``received`` names, for columns whose
    values may have changed since, the columns that hold the values to check.

    Returns ``<id_col>, leaf, subroot, root, proof, folded_root, verified`` for every row: the
    proof is the siblings' digests from the leaf up, joined; ``folded_root`` is what the
    received row and the proof lead to.  Rows that repeat each get their own leaf and row.
    """
    got = {c: docs[r] for c, r in (received or {}).items()}
    changed = reduce(Column.__or__, (~docs[c].eqNullSafe(value) for c, value in got.items()), F.lit(False))
    rows = docs.select(docs[group_col].alias("group"), docs[id_col].alias("id"), row_digest([docs[c] for c in columns]).alias("digest"),
                       F.when(changed, row_digest([got.get(c, docs[c]) for c in columns])).alias("changed"))
    placed = with_positions(rows, ["group", "id", "digest", "changed"])
    groups = placed.groupBy(F.col("group").alias("name")).agg(
        F.min("position").alias("tree"), F.count(F.lit(1)).alias("n")).checkpoint()
    n_groups = groups.count()
    leaves = placed.join(F.broadcast(groups) if n_groups <= BROADCAST_GROUPS else groups, F.col("group").eqNullSafe(F.col("name")))
    stacked = _stack(leaves.select("tree", (F.col("position") - F.col("tree")).alias("place"), "n", "digest", "id",
                                   F.coalesce("changed", "digest").alias("received")), ["id", "received"], fanout, layers)

    # The groups' roots are the leaves of the last tree.
    below = with_positions(_next_leaves(stacked[-1]), ["tree"])
    top = _stack(below.withColumns({"tree": F.lit(0).cast("long"), "place": F.col("position") - 1, "n": F.lit(n_groups).cast("long")}),
                 ["below_tree", "below_run"], fanout, layers)
    root = top[-1].select("digest").first()

    located = top[-1].select("*", F.array().cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"))
    for runs in reversed([*stacked, *top[:-1]]):
        paths = located.mapInArrow(_locate(fanout), f"tree long, run long, path {PATH}, subroot string")
        located = runs.join(paths, ["tree", "run"])
        if runs is stacked[-1]:
            located = located.withColumn("subroot", F.col("digest"))
    out = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                        *(T.StructField(c, T.StringType()) for c in ("leaf", "subroot", "root", "proof", "folded_root")),
                        T.StructField("verified", T.BooleanType())])
    return located.mapInArrow(_verify(fanout, root and root[0], out.names), out)
