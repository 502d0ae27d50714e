"""Near-duplicate documents by bottom-k sketches from one hash function.

A document is the set of its shingles (runs of three words, if not set
otherwise), each hashed once. Its sketch is the smallest of these hashes.

1. Documents with equal sets form a class at once; one stands for all.
2. Inverted lists hold the documents that retain the same two neighbouring
   values. Texts that share 85 % of their shingles miss every common list with
   a probability below one in a hundred million, while a phrase that very many
   texts quote rarely brings two of its values next to each other.
3. In each list the smallest document is the centre, and the others are paired
   with it: as many pairs as entries, never all pairs of a list. The smallest
   values of the union of two sketches estimate the overlap and drop the pairs
   that are far apart. What a centre leaves over is grouped again around the
   next smallest documents until the list is used up, so that documents which
   share a common passage with unrelated ones still meet each other.
4. Exact overlaps on full shingle sets decide. A document that isn't linked to
   its centre is compared with all others around it.

Large groups are split into blocks of bounded size. Documents not yet linked
then visit the other blocks in a second pass, so splitting loses no link. They
come in parts of bounded size too: no task ever holds the texts of a whole group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import count, groupby
from math import ceil, comb
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stardepot.llm.components import components
from stardepot.llm.shared import by_size, record_batch, stored, table

WORDS, PERCENT = 3, 85
SKETCH = 24  # hashes in a sketch, at least
FAR = 0.4  # estimated similarity below which two documents aren't compared
TIGHT = 0.75  # from here on all that is similar to a document is near its centre too
PART = 2000  # documents of a list that are regrouped with those of another part
BLOCK = 1000  # documents compared in one group

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def sketch_size(percent: int) -> int:
    """Hashes in a sketch with which less than one in a million pairs at ``percent`` is estimated below ``FAR``."""
    if not 60 <= percent <= 100:
        raise ValueError(f"documents are compared from 60 to 100 %, not {percent}")
    for size in count(SKETCH):
        below = range(ceil(FAR * size))
        if sum(comb(size, i) * percent**i * (100 - percent) ** (size - i) for i in below) * 10**6 < 100**size:
            return size


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (multiply and shift)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) ^ (values >> np.uint64(31))


def shingle_sets(texts: list[bytes | None], words: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles.

    Words are separated by ASCII white space, with A-Z in lower case. A text of
    fewer words is one shingle; one without words has none.
    """
    texts = [text or b"" for text in texts]
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]).translate(_LOWER), np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data])) + 1
    starts, ends = edges[::2], edges[1::2]
    hashes = np.zeros(len(starts), np.uint64)
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    going, at = np.arange(len(starts)), starts
    while len(going):  # eight bytes of every word at a time
        left = np.minimum(ends[going] - at, 8).astype(np.uint64)
        part = eight[at] & (np.uint64(2**64 - 1) >> (np.uint64(64) - left * np.uint64(8)))
        hashes[going] = _mixed(hashes[going] * np.uint64(0xA0761D6478BD642F) + part + left)
        more = ends[going] - at > 8
        going, at = going[more], at[more] + 8
    shingles = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        shingles[: max(0, len(hashes) - i)] += hashes[i:] * np.uint64(2 * i + 0x8EBC6AF09C88C6E3)
    shingles = _mixed(shingles).view(np.int64)
    bounds = np.searchsorted(starts, np.cumsum([1, *(len(text) + 1 for text in texts)])).tolist()
    return [
        np.unique(shingles[a : b - words + 1]) if b - a >= words else _short(hashes[a:b])
        for a, b in zip(bounds, bounds[1:])
    ]


def _short(hashes: np.ndarray) -> np.ndarray:
    """The one shingle of a text with few words, if it has any."""
    return np.array([int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)] * bool(len(hashes)), np.int64)


def sketches(docs: DataFrame, words: int = WORDS, size: int = SKETCH) -> DataFrame:
    """doc_id, n_shingles, the sketch and a digest of the whole set (null for an empty one)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1):
            sets = shingle_sets(batch.column(1).cast(pa.binary()).to_pylist(), words)
            rows = (
                (doc, len(s), s[:size], hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                for doc, s in zip(batch.column(0).to_pylist(), sets)
            )
            yield record_batch(rows, doc_id=pa.int64(), n_shingles=pa.int64(), sketch=pa.list_(pa.int64()), same=pa.binary())

    return docs.selectExpr("cast(doc_id as long)", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, sketch array<long>, same binary"
    )


def _estimate(a: Column, b: Column, size: int) -> Column:
    """Similarity estimated from the smallest values of the union of two sketches."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, size)
    return F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union)


def candidates(sketched: DataFrame, size: int = SKETCH) -> DataFrame:
    """Pairs (centre, doc_id) of documents that may be similar, from ``sketched(doc_id, sketch)``."""
    neighbours = F.transform(
        F.sequence(F.lit(1), F.size("sketch") - 1), lambda i: F.xxhash64(F.get("sketch", i - 1), F.get("sketch", i))
    )
    lists = sketched.where(F.size("sketch") > 1).select("doc_id", F.explode(neighbours).alias("value"))
    centres = lists.groupBy("value").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")).where("centre < last")
    pairs = lists.join(centres, "value").where("doc_id <> centre").select("centre", "doc_id").distinct()
    first = sketched.select(F.col("doc_id").alias("centre"), F.col("sketch").alias("centre_sketch"))
    both = pairs.join(first, "centre").join(sketched.select("doc_id", "sketch"), "doc_id")
    estimate = _estimate(F.col("centre_sketch"), F.col("sketch"), size)
    judged = stored(both.select("centre", "doc_id", estimate.alias("estimate")))
    loose = judged.where(F.col("estimate") < TIGHT)
    left = lists.join(centres, "value").join(loose, ["centre", "doc_id"]).select("value", "doc_id", "estimate").distinct()
    near = judged.where(F.col("estimate") >= FAR).select("centre", "doc_id")
    return near.union(_regrouped(stored(left), sketched, size)).distinct()


def _regrouped(left: DataFrame, sketched: DataFrame, size: int) -> DataFrame:
    """Pairs (centre, doc_id) among what the centres of the lists in ``left(value, doc_id, estimate)`` left over."""

    def regroup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, members in groupby(rows, key=itemgetter(0, 1, 2)):
            *_, ids, found = zip(*members)
            if pairs := [(ids[a], ids[b]) for a, b in near_groups(found, size)]:
                yield record_batch(pairs, centre=pa.int64(), doc_id=pa.int64())

    # Lists of the same documents count once, and those whose centre is near to all are done.
    members = F.struct(F.count("*"), F.bit_xor(F.xxhash64("doc_id")), F.min("doc_id"), F.max("doc_id"))
    full = left.groupBy("value").agg(members.alias("members"), F.count("*").alias("n"), F.min("estimate").alias("least"))
    full = full.where((F.col("n") > 1) & (F.col("least") < FAR))
    full = full.groupBy("members").agg(F.min("value").alias("value"), F.ceil(F.first("n") / PART).cast("int").alias("parts"))
    own, other = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    cells = left.join(full, "value").select("value", "doc_id", own.alias("own"), other.alias("other"))
    placed = cells.select("value", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "doc_id")
    rows = placed.join(sketched.select("doc_id", "sketch").dropDuplicates(["doc_id"]), "doc_id")
    ordered = rows.select("value", "one", "two", "doc_id", "sketch").repartition("value", "one", "two")
    return ordered.sortWithinPartitions("value", "one", "two", "doc_id").mapInArrow(regroup, "centre long, doc_id long")


def near_groups(found: Sequence[list[int]], size: int) -> Iterator[tuple[int, int]]:
    """Pairs (first, other) of places in ``found``, whose sketches are joined by estimates from ``FAR`` on."""
    sizes = np.array([len(sketch) for sketch in found])
    values = np.full((len(found), size), np.iinfo(np.int64).max)
    values[np.arange(size) < sizes[:, None]] = np.concatenate(found)
    rest = np.arange(len(found))
    while len(rest) > 1:
        first, rest = int(rest[0]), rest[1:]
        waiting = [first]
        while waiting and len(rest):
            i = waiting.pop()
            one, others = values[i, : sizes[i]], values[rest]
            place = np.searchsorted(one, others)
            shared = (one[np.minimum(place, len(one) - 1)] == others) & (np.arange(size) < sizes[rest, None])
            before = np.cumsum(shared, axis=1)
            union = np.minimum(len(one) + sizes[rest] - before[:, -1], size)
            # A shared value's rank in the union: smaller ones on both sides, the shared ones once.
            ranked = shared & (np.arange(size) + place - before + 1 < size)
            near = ranked.sum(axis=1) >= FAR * union
            waiting += rest[near].tolist()
            yield from ((first, j) for j in rest[near].tolist())
            rest = rest[~near]


def _alike(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each of ``others`` shares enough with ``one``; all are sorted and not empty."""
    values = np.concatenate(others)
    found = one[np.minimum(np.searchsorted(one, values), len(one) - 1)] == values
    sizes = np.array([len(other) for other in others])
    shared = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * shared >= percent * (len(one) + sizes - shared)


class Group:
    """Documents around a centre, the first of them, with the links found so far."""

    def __init__(self, docs: list[int], sets: list[np.ndarray], percent: int) -> None:
        self.docs, self.sets, self.percent = docs, sets, percent
        self.sizes = np.array([len(s) for s in sets])
        self.joined = np.arange(len(docs))  # equal numbers: joined by links
        self.links: list[tuple[int, int]] = []

    def link(self, i: int, others: np.ndarray) -> None:
        """Compare document ``i`` with those of ``others`` it isn't joined to."""
        low, high = np.minimum(self.sizes[others], self.sizes[i]), np.maximum(self.sizes[others], self.sizes[i])
        others = others[(self.joined[others] != self.joined[i]) & (100 * low >= self.percent * high)]
        if len(others):
            for j in others[_alike(self.sets[i], [self.sets[j] for j in others], self.percent)].tolist():
                if self.joined[i] != self.joined[j]:
                    self.links.append((self.docs[i], self.docs[j]))
                    self.joined[self.joined == self.joined[j]] = self.joined[i]

    def link_all(self) -> list[int]:
        """Join all similar documents; returns those that aren't joined to the centre."""
        for i in range(len(self.docs)):
            if i == 0 or self.joined[i] != self.joined[0]:
                self.link(i, np.arange(len(self.docs)))
        return [doc for doc, joined in zip(self.docs, self.joined) if joined != self.joined[0]]


def _compare(placed: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (src, dst) within the groups of ``placed(centre, block, role, doc_id)``.

    Roles: 0 the centre, 1 a resident, 2 a visitor from another block. A row
    with a null ``dst`` names a resident that isn't joined to its centre.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (centre, block), members in groupby(rows, key=itemgetter(0, 1)):
            _, _, roles, ids, texts = zip(*members)
            group, residents = Group(list(ids), shingle_sets(list(texts), words), percent), sum(role < 2 for role in roles)
            apart = []
            if residents == len(ids):
                apart = group.link_all()
            for visitor in range(residents, len(ids)):
                group.link(visitor, np.arange(residents))
            out = [(centre, block, a, b) for a, b in group.links] + [(centre, block, a, None) for a in apart]
            yield record_batch(out, centre=pa.int64(), block=pa.int64(), src=pa.int64(), dst=pa.int64())

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    # Always merged: texts travel once, whatever the number of candidates.
    rows = placed.hint("merge").join(texts, "doc_id").select("centre", "block", "role", "doc_id", "text")
    ordered = rows.repartition("centre", "block").sortWithinPartitions("centre", "block", "role", "doc_id")
    return stored(ordered.mapInArrow(compare, "centre long, block long, src long, dst long"))


def similar_links(docs: DataFrame, pairs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Links (src, dst) that join all similar documents among ``pairs(centre, doc_id)``."""
    blocks = pairs.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    centres = blocks.select("centre", every, F.lit(0).alias("role"), F.col("centre").alias("doc_id"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    residents = pairs.join(blocks, "centre").select("centre", own.alias("block"), F.lit(1).alias("role"), "doc_id")
    placed = stored(centres.union(residents))
    found = _compare(placed, docs, words, percent)
    links = found.where("dst is not null").select("src", "dst")
    apart = found.where("dst is null").join(blocks.where("blocks > 1"), "centre")
    if apart.isEmpty():
        return links
    # Block b meets part p of the visitors in the group b * parts + p.
    parts = apart.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    visitors = apart.join(parts, "centre").select(
        "centre", "parts", F.col("block").alias("home"), F.col("src").alias("doc_id"), every.alias("other")
    )
    group = F.col("other") * F.col("parts") + F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    visits = visitors.where("other <> home").select("centre", group.alias("block"), F.lit(2).alias("role"), "doc_id")
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    hosts = placed.join(parts, "centre").withColumn("part", part)
    hosts = hosts.select("centre", (F.col("block") * F.col("parts") + F.col("part")).alias("block"), "role", "doc_id")
    hosts = hosts.join(visits.select("centre", "block").distinct(), ["centre", "block"], "left_semi")
    return links.union(_compare(hosts.union(visits), docs, words, percent).where("dst is not null").select("src", "dst"))


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``docs(doc_id, text)``.

    Two documents are linked if they share at least ``percent`` of all their
    runs of ``words`` words.
    ``component_id`` is the smallest document reachable by links, and ``kept``
    marks that document. Texts without words are linked with nothing. Rows that
    repeat an id share its class. Further columns are ignored, and an empty
    table gives an empty result.
    """
    size = sketch_size(percent)
    base = stored(sketches(docs, words, size))
    classes = base.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    pairs = stored(candidates(base.join(classes.select("first"), F.col("doc_id") == F.col("first"), "left_semi"), size))
    linked = components(similar_links(docs, pairs, words, percent))
    copies = classes.where("n > 1").select("same", "first")
    component = F.coalesce("component", "first", "doc_id")
    return (
        base.join(copies, "same", "left")
        .withColumn("node", F.coalesce("first", "doc_id"))
        .join(linked, "node", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(table(spark, folder, "documents"))
