"""Approximate nearest neighbours by cosine, through learned partitions.

Vectors that are neighbours should lie in the same partition, and partitions
should be of like size. Both are asked of the data themselves:

1. A bounded sample of vectors becomes a graph of nearest neighbours. Cutting it
   in halves again and again, each time along few edges, gives balanced parts.
2. A small classifier learns from the sample in which parts a vector's
   neighbours lie. It files every row under its likeliest part, and sends a
   query to several.
3. How many parts a query needs is measured on sample vectors kept out of the
   training: as few as find ``RECALL`` of their true neighbours. Vectors without
   any structure take most parts, those in clusters a few.
4. In each part the queries sent there meet its vectors, cosines of the original
   vectors are computed in double precision, and the best of all parts are kept.

Copies of one vector are represented by the few smallest ids that a result can
show. Large parts are split into blocks of vectors and of queries, which meet
pairwise, and vectors stream past the queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stardepot.llm.shared import record_batch, stored, table

SAMPLE = 10_000  # vectors the partitions are learnt from, about
SAMPLE_VALUES = 10_000_000  # numbers in them at most, which bounds the sample of long vectors
HELD_OUT = 10  # every so many vectors of the sample measure the recall and are not learnt from
RECALL = 0.96
NEIGHBOURS = 10  # edges of a vector in the graph
PART_ROWS = 1000  # vectors in a part, until there are ``MOST_PARTS``
MOST_PARTS = 64
BLOCK_ROWS, BLOCK_QUERIES = 200_000, 4000  # of a part that meet in one task
CHUNK = 1000  # vectors compared with a block's queries at a time
ROUNDING = 1e-9  # of quick cosines; close ones are computed again, alike for all


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest(units: np.ndarray, others: np.ndarray, k: int, apart: bool = False) -> np.ndarray:
    """Rows of the ``k`` nearest ``others`` for each of ``units``; with ``apart``, both are the same rows and not their own neighbours."""
    found = []
    for start in range(0, len(units), 128):
        close = units[start : start + 128] @ others.T
        if apart:
            close[np.arange(len(close)), np.arange(start, start + len(close))] = -2
        found.append(np.argpartition(close, -k, axis=1)[:, -k:].copy())
    return np.concatenate(found)


def halve(size: int, edges: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Which of ``size`` nodes form one half of a balanced cut through few ``edges`` (pairs of nodes)."""
    one, two = np.concatenate((edges, edges[:, ::-1])).T
    degree = np.bincount(one, minlength=size) + 1.0
    place = random.standard_normal(size)
    for _ in range(60):  # neighbours draw each other close, which leaves the slowest vibration of the graph
        place = (np.bincount(one, place[two], size) + place) / degree
        place -= place @ degree / degree.sum()
        place /= np.abs(place).max() or 1
    side = np.zeros(size, bool)
    side[np.argsort(place, kind="stable")[size // 2 :]] = True
    best, cut = side.copy(), np.count_nonzero(side[one] != side[two])
    for _ in range(20):  # swap the nodes that have most of their edges on the other side
        across = side[one] != side[two]
        gain = np.bincount(one, 2.0 * across - 1, size)
        left, right = (nodes[np.argsort(-gain[nodes], kind="stable")] for nodes in (np.flatnonzero(~side), np.flatnonzero(side)))
        pairs = min(len(left), len(right))
        useful = np.count_nonzero(gain[left[:pairs]] + gain[right[:pairs]] > 0)
        swapped = (useful + 1) // 2
        side[left[:swapped]], side[right[:swapped]] = True, False
        now = np.count_nonzero(side[one] != side[two])
        if now < cut:
            best, cut = side.copy(), now
        if not useful:
            break
    return best


def balanced_parts(graph: np.ndarray, parts: int) -> np.ndarray:
    """Part of each node of ``graph`` (its neighbours, row by row); ``parts`` is a power of two and they differ by a node or so."""
    random, part = np.random.default_rng(11), np.zeros(len(graph), np.int64)
    edges = np.stack((np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()), axis=1)
    for _ in range(parts.bit_length() - 1):
        inside = edges[part[edges[:, 0]] == part[edges[:, 1]]]
        new, number = part * 2, np.zeros(len(graph), np.int64)
        for p in range(part.max(initial=0) + 1):
            nodes = np.flatnonzero(part == p)
            number[nodes] = np.arange(len(nodes))
            new[nodes] += halve(len(nodes), number[inside[part[inside[:, 0]] == p]], random)
        part = new
    return part


class Partitions(NamedTuple):
    """Linear classifier of vectors into parts, and how many parts a query is sent to."""

    weights: np.ndarray  # a row for each dimension and one for the constant
    probes: int

    def ranked(self, vectors: np.ndarray, first: int) -> np.ndarray:
        """The ``first`` likeliest parts of each vector, likeliest first."""
        scores = _with_constant(unit_vectors(vectors)) @ self.weights
        return np.argsort(-scores, axis=1, kind="stable")[:, :first]


def _with_constant(units: np.ndarray) -> np.ndarray:
    return np.concatenate((units, np.ones((len(units), 1))), axis=1)


def fit_classifier(units: np.ndarray, shares: np.ndarray, steps: int = 200, rate: float = 0.5) -> np.ndarray:
    """Weights whose softmax comes close to the ``shares`` of each row, by gradient descent with step sizes of its own (Adam)."""
    rows = _with_constant(units)
    weights = np.zeros((rows.shape[1], shares.shape[1]))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        scores = rows @ weights
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        gradient = rows.T @ (chance - shares) / len(rows) + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def learn_partitions(sample: np.ndarray, parts: int, k: int) -> Partitions:
    """Partitions learnt from ``sample``, with as many probes as find ``RECALL`` of the ``k`` nearest of its held-out vectors."""
    units = unit_vectors(sample)
    held = np.arange(len(units)) % HELD_OUT == 0
    known, asked = units[~held], units[held]
    if len(known) <= parts:
        return Partitions(np.zeros((sample.shape[1] + 1, parts)), parts)
    graph = nearest(known, known, min(NEIGHBOURS, len(known) - 1), apart=True)
    part = balanced_parts(graph, parts)
    around = part[np.concatenate((graph, np.arange(len(known))[:, None]), axis=1)]
    shares = np.stack([(around == p).mean(axis=1) for p in range(parts)], axis=1)
    learnt = Partitions(fit_classifier(known, shares), parts)
    filed = learnt.ranked(known, 1)[:, 0]
    wanted = filed[nearest(asked, known, min(k, len(known)))]
    probes = (learnt.ranked(asked, parts)[:, None, :] == wanted[:, :, None]).argmax(axis=2) + 1
    return learnt._replace(probes=int(np.quantile(probes, RECALL, method="higher")))


class Block:
    """Queries of one block with the nearest vectors seen so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.norms = np.sqrt((vectors**2).sum(axis=1))
        self.units = vectors / self.norms[:, None]
        self.worst = np.full(len(ids), -np.inf)  # score to beat
        self.best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))  # query, id and score

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take the nearest of further vectors into account."""
        norms = np.sqrt((vectors**2).sum(axis=1))
        close = self.units @ (vectors / norms[:, None]).T
        close[self.ids[:, None] == ids] = -np.inf
        bound = self.worst
        if len(ids) > self.k:
            bound = np.maximum(bound, np.partition(close, -self.k, axis=1)[:, -self.k])
        query, other = np.nonzero((close >= bound[:, None] - ROUNDING) & (close > -np.inf))
        exact = (self.vectors[query] * vectors[other]).sum(axis=1) / (self.norms[query] * norms[other])
        query, found, score = (np.concatenate(x) for x in zip(self.best, (query, ids[other], exact)))
        order = np.lexsort((found, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.k
        self.best = (query[kept], found[order[kept]], score[order[kept]])
        last = place[kept] == self.k - 1
        self.worst[self.best[0][last]] = self.best[2][last]


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as rows of double-precision numbers."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(column), -1)


def _search_blocks(cells: DataFrame, k: int) -> DataFrame:
    """query_id, vec_id and score of the ``k`` nearest within each cell; its queries (role 0) come before its vectors."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, waiting, block = None, [], None

        def results() -> Iterator[pa.RecordBatch]:
            if block:
                query, found, score = block.best
                yield pa.RecordBatch.from_arrays([pa.array(block.ids[query]), pa.array(found), pa.array(score)], ["query_id", "vec_id", "score"])

        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(4)], axis=1)
            starts = np.flatnonzero(np.any(np.diff(keys, axis=0, prepend=-1) != 0, axis=1)) if len(keys) else []
            for start, end in pairwise([*starts, len(keys)]):
                if cell != tuple(keys[start, :3]):
                    yield from results()
                    cell, waiting, block = tuple(keys[start, :3]), [], None
                if keys[start, 3] == 0:
                    waiting.append(batch.slice(start, end - start))
                    continue
                if waiting and block is None:
                    ids = np.concatenate([some.column(4).to_numpy() for some in waiting])
                    block = Block(ids, np.concatenate([_matrix(some.column(5)) for some in waiting]), k)
                for at in range(start, end, CHUNK) if block else ():
                    some = batch.slice(at, min(CHUNK, end - at))
                    block.meet(some.column(4).to_numpy(), _matrix(some.column(5)))
        yield from results()

    key = ["part", "block", "asked", "role"]
    ordered = cells.repartition(*key[:3]).sortWithinPartitions(*key).select(*key, "vec_id", "embedding")
    return ordered.mapInArrow(search, "query_id long, vec_id long, score double")


def usable_vectors(rows: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows with a direction; shorter vectors are filled up with zeros."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.where("vec_id is not null").where(finite & F.exists("embedding", lambda x: x != 0))
    longest = valid.agg(F.max(F.size("embedding"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast(rows.schema["embedding"].dataType.elementType), F.lit(longest) - F.size("embedding"))
    return valid.select(F.col("vec_id").cast("long"), F.concat("embedding", zeros).alias("embedding"))


def nearest_neighbours(rows: DataFrame, asked: Column, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest rows found for each row of ``rows(vec_id, embedding)`` that is ``asked``.

    The score is the cosine. A row isn't its own neighbour, and equal scores go
    by id. With ``k`` others or fewer, a query that reaches all parts gets them
    all. Vectors that are null, empty or zero or hold a null, NaN or infinity
    take no part, nor do those without an id. A shorter vector counts as filled
    up with zeros. Rows that repeat an id are not each other's neighbours.
    Further columns are ignored, and an empty table gives an empty result.
    """
    vectors = usable_vectors(rows)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    index = stored(vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"))
    total = index.count()
    first = index.first()
    if first is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    size = min(SAMPLE, SAMPLE_VALUES // len(first["embedding"]))
    share = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1_000_000)) < 1_000_000 * size / total
    sample = index.where(share).orderBy("vec_id").dropDuplicates(["embedding"]).toArrow()
    parts = 2
    while parts < MOST_PARTS and parts * PART_ROWS < total:
        parts *= 2
    vectors_known = _matrix(sample.column("embedding").combine_chunks()) if len(sample) else np.zeros((0, len(first["embedding"])))
    learnt = rows.sparkSession.sparkContext.broadcast(learn_partitions(vectors_known, parts, k))

    def place(df: DataFrame, probes: int) -> DataFrame:
        """Rows of ``df`` with each of their ``probes`` likeliest parts."""

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    ranked = learnt.value.ranked(_matrix(batch.column(1)), probes)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(ranked), pa.list_(pa.int64()))], ["vec_id", "embedding", "parts"])

        kind = df.schema["embedding"].dataType.simpleString()
        routed = df.select("vec_id", "embedding").mapInArrow(route, f"vec_id long, embedding {kind}, parts array<long>")
        return routed.select("vec_id", "embedding", F.explode("parts").alias("part"))

    filed, sent = stored(place(index, 1)), stored(place(vectors.where(asked), learnt.value.probes))
    blocks = filed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    groups = sent.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("groups"))
    sizes = F.broadcast(blocks.join(groups, "part"))  # a row for each part
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    cells = filed.join(sizes, "part").select("part", own("blocks").alias("block"), every("groups").alias("asked"), F.lit(1).cast("long").alias("role"), "vec_id", "embedding").union(
        sent.join(sizes, "part").select("part", every("blocks"), own("groups"), F.lit(0).cast("long"), "vec_id", "embedding")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = _search_blocks(cells, k).withColumn("rank", rank).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
