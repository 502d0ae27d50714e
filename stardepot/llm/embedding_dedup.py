"""Near-duplicate embeddings by a pigeonhole join over subspaces.

Unit vectors with cosine c are sqrt(2 - 2c) apart. A random rotation spreads
that distance over all dimensions, which are then split into ``BLOCKS`` blocks.
Two vectors within the squared distance d are within d / BLOCKS in at least one
block, so every similar pair is found by searching each low-dimensional block
with its share of the budget:

1. Equal vectors are counted once and represented by the smallest id.
2. In each block, a grid on the first coordinates forms cells, on more of them
   the more vectors a label has. On each coordinate, a vector close below a
   cell's border is also placed in the next cell. A similar pair then meets in
   exactly one cell where neither is a copy on the same coordinate.
3. Each cell compares its vectors. Candidates within the block's budget are
   verified by their exact cosine, and a pair counts only in the first block
   that finds it.

A cell returns a count per vector and the links that join its groups, never all
pairs. A cell that is still full is cut into parts of bounded size, and every
two parts are compared by themselves, so that no task holds a whole cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardepot.llm.components import components
from stardepot.llm.shared import record_batch, stored, table

COSINE = 0.98
BLOCKS = 4
AXES = 15  # coordinates of a block that can form its grid
CELL_WIDTH = 3  # in units of the block's search radius
CELL_ROWS = 4096  # vectors of a cell that are compared in one part
CELL_SHARE = 0.65  # of a cell's vectors that are usually left in its larger half, copies included
SLACK = 1e-9  # rounding of block distances; exact cosines decide


def rotation(dimensions: int) -> np.ndarray:
    """The same random orthogonal matrix for every call."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((dimensions, dimensions)))[0]


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _blocks(units: np.ndarray) -> list[np.ndarray]:
    return np.array_split(units @ rotation(units.shape[1]), min(BLOCKS, units.shape[1]), axis=1)


def _budget(blocks: int) -> float:
    """Squared distance that similar vectors have at most in one of so many blocks."""
    return (2 - 2 * COSINE) / blocks + SLACK


def cells(units: np.ndarray, axes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Block, rows, their cells, and the coordinates (as bits) on which each is a copy from the cell before."""
    blocks = _blocks(units)
    radius = np.sqrt(_budget(len(blocks)) + SLACK)
    for number, block in enumerate(blocks):
        rows, cell, copied = np.arange(len(units)), np.zeros(len(units), np.int64), np.zeros(len(units), np.int64)
        for axis in range(min(axes, AXES, block.shape[1])):
            at = block[rows, axis] / (CELL_WIDTH * radius)
            home = np.floor(at).astype(np.int64)
            close = np.flatnonzero(at + 1 / CELL_WIDTH >= home + 1)
            # Coordinates lie from -1 to 1, so a cell's number fits into four bits.
            cell = np.concatenate((cell * 16 + home + 8, cell[close] * 16 + home[close] + 9))
            copied = np.concatenate((copied, copied[close] | 1 << axis))
            rows = np.concatenate((rows, rows[close]))
        yield number, rows, cell, copied


def link_parts(
    ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, copied: np.ndarray, second: np.ndarray, number: int
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Linked vectors of each vector, and links that join their groups, as found by block ``number``.

    If some vectors are in the ``second`` part, only pairs across both parts are compared.
    """
    units = unit_vectors(vectors)
    blocks = _blocks(units)
    budget = _budget(len(blocks))
    joined, links, counts = np.arange(len(ids)), [], np.zeros(len(ids), np.int64)
    across = second.any()
    ones, others = np.flatnonzero(~second), np.flatnonzero(second == across)
    for part in np.array_split(ones, -(-len(ones) // 256) or 1):

        def near(block: np.ndarray) -> np.ndarray:
            some, rest = block[part], block[others]
            return (some**2).sum(1)[:, None] + (rest**2).sum(1) - 2 * some @ rest.T <= budget

        found = near(blocks[number]) & ((copied[part, None] & copied[others]) == 0)
        found &= part[:, None] != others
        if not found.any():
            continue
        found &= units[part] @ units[others].T >= COSINE
        for earlier in blocks[:number]:
            found &= ~near(earlier)
        counts[part] += found @ copies[others]
        if across:
            counts[others] += copies[part] @ found
        some = found.any(1)
        for i, row in zip(part[some].tolist(), found[some]):
            linked = others[row]
            groups, firsts = np.unique(joined[linked], return_index=True)
            new = groups != joined[i]
            links += [(int(ids[i]), int(ids[j])) for j in linked[firsts[new]]]
            joined[np.isin(joined, groups[new])] = joined[i]
    return counts, links


def near_duplicate_vectors(rows: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``rows(vec_id, embedding, label)``.

    Vectors link if their labels are equal and their cosine reaches ``COSINE``.
    A vector links with nothing if it or its label is null, or if it is empty,
    zero or holds a null, NaN or infinity; vectors of different lengths don't
    link either. ``component_id`` is the smallest id reachable. Rows with equal
    vectors link with each other. Further columns are ignored, and an empty
    table gives an empty result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = rows.select("vec_id", F.when(usable, F.col("label")).alias("label"), F.when(usable, F.col("embedding")).alias("embedding"))
    distinct = stored(
        rows.where("label is not null").groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    )

    # Labels with many vectors get a finer grid.
    halvings = F.ceil(F.log(F.count("*") / CELL_ROWS) / -math.log(CELL_SHARE)).cast("int")
    many = distinct.groupBy("label").agg(F.count("*").alias("n"), halvings.alias("axes")).where(F.col("n") > CELL_ROWS)
    gridded = distinct.join(many.drop("n"), "label", "left").select("label", "embedding", "first", "copies", F.coalesce("axes", F.lit(0)).alias("axes"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = np.array([(len(v), axes) for v, axes in zip(batch.column(1).to_pylist(), batch.column(4).to_pylist())]).reshape(-1, 2)
            for length, axes in np.unique(kinds, axis=0).tolist():
                some = batch.filter(pa.array((kinds == (length, axes)).all(1))).select(batch.schema.names[:4])
                units = unit_vectors(np.array(some.column(1).to_pylist(), np.float64))
                for number, at, cell, copied in cells(units, axes):
                    for rows in np.array_split(np.arange(len(at)), -(-len(at) // 10_000) or 1):
                        keys = [np.full(len(rows), length), np.full(len(rows), number), cell[rows], copied[rows]]
                        columns = [*some.take(pa.array(at[rows])).columns, *map(pa.array, keys)]
                        yield pa.RecordBatch.from_arrays(columns, [*some.schema.names, "length", "block", "cell", "copied"])

    kind = distinct.schema["embedding"].dataType.simpleString()
    label = distinct.schema["label"].dataType.simpleString()
    schema = f"label {label}, embedding {kind}, first long, copies long, length long, block long, cell long, copied long"
    placed = gridded.mapInArrow(place, schema)
    key = ["label", "length", "block", "cell"]
    full = placed.groupBy(*key).count().where(F.col("count") > CELL_ROWS)
    full = full.select(*key, F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    split = (
        placed.join(full, key, "left")
        .withColumn("own", F.pmod(F.xxhash64("first"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(
            *key, F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
            (F.col("own") > F.col("other")).alias("second"), "copied", "first", "copies", "embedding",
        )
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (*_, number, _, one, two), members in groupby(rows, key=itemgetter(0, 1, 2, 3, 4, 5)):
            second, copied, ids, copies, vectors = (np.array(c) for c in list(zip(*members))[6:])
            if one < two and (second.all() or not second.any()):
                continue  # the other part is empty
            counts, links = link_parts(ids, copies, vectors.astype(np.float64), copied, second, number)
            out = [(i, None, n) for i, n in zip(ids.tolist(), counts.tolist()) if n] + [(a, b, 0) for a, b in links]
            yield record_batch(out, src=pa.int64(), dst=pa.int64(), n=pa.int64())

    ordered = split.repartition(*key, "one", "two").sortWithinPartitions(*key, "one", "two")
    found = stored(ordered.mapInArrow(link, "src long, dst long, n long"))
    counts = found.where("dst is null").groupBy(F.col("src").alias("first")).agg(F.sum("n").alias("n"))
    joined = components(found.where("dst is not null").select("src", "dst")).withColumnRenamed("node", "first")
    classes = distinct.join(counts, "first", "left").join(joined, "first", "left").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("links"),
        F.coalesce("component", "first").alias("component"),
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(classes, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def group_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all embeddings."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
