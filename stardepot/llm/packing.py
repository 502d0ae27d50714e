"""Best-fit packing of documents into training sequences of a fixed length.

A document longer than a sequence is cut into full pieces behind one shorter
first piece. Full pieces fill a sequence each. The loose ones are packed by
best fit, longest first, in bulk-synchronous rounds:

1. Documents are encoded once. Loose pieces are range-sorted by length: each
   gets its rank among the pieces of its length, from its place in its task
   and prefix sums over the tasks.
2. In each round all pieces of one length seek their successor, the smallest
   gap that holds them. The r-th piece takes the r-th gap, so no two pieces
   want the same one. Gaps shrink, and the next round starts from the new gaps.
   Pieces left over open new sequences.
3. Every piece looks up its place by length and rank.

Pieces of one length are interchangeable, and so are gaps of one size. The
rounds therefore move whole runs of ranks: what they hold depends on the
sequence length alone, never on the number of documents.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stardepot.llm.shared import record_batch, stored, table
from stardepot.llm.word_encoder import read_tokenizer, word_encoder

CUT = "doc_id long, part int, loose int, loose_rank long, full_rank long, lengths array<int>, crcs array<long>"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def best_fit_rounds(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Place ``counts[length]`` pieces of each length into as few sequences as best fit needs.

    Returns runs (length, first rank, pieces, first sequence, offset), sorted
    by length and rank, and the number of sequences. Piece ``rank + i`` of a
    run goes to sequence ``first + i``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs of sequences (first, number)
    sizes: list[int] = []  # of the gaps there are, ascending
    runs, sequences = [], 0

    def leave(size: int, first: int, number: int) -> None:
        if size and number:
            if size not in gaps:
                bisect.insort(sizes, size)
            gaps.setdefault(size, []).append((first, number))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            successor = bisect.bisect_left(sizes, length)
            if successor < len(sizes):
                size = sizes[successor]
                first, number = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[successor]
            else:
                size, first = capacity, sequences
                number = -(-left // (capacity // length))
                sequences += number
            taken = min(left, number)
            runs.append((length, rank, taken, first, capacity - size))
            leave(size, first + taken, number - taken)
            leave(size - length, first, taken)
            left, rank = left - taken, rank + taken
    return np.array(sorted(runs), np.int64).reshape(-1, 5), sequences


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode and cut every document; ranks count the pieces of the same length before it in its task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        seen, full = np.zeros(capacity, np.int64), 0
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.frombuffer(encoder.encode(text), encoder.dtype).astype("<u4").tobytes() + end
                n = len(ids) // 4
                loose = n % capacity
                edges = [0, *range(loose or capacity, n + 1, capacity)]
                crcs = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(edges, edges[1:])]
                rows.append((doc, part, loose, int(seen[loose]), full, np.diff(edges).tolist(), crcs))
                seen[loose] += 1
                full += n // capacity
            yield record_batch(
                rows, doc_id=pa.int64(), part=pa.int32(), loose=pa.int32(), loose_rank=pa.int64(), full_rank=pa.int64(),
                lengths=pa.list_(pa.int32()), crcs=pa.list_(pa.int64()),
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, CUT)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """One row per piece of ``docs(doc_id, text)`` with its sequence and offset there.

    Each text ends with ``end_id``; a null or empty text is that id alone.
    Further columns are ignored. Repeated rows are packed like any others. An
    empty table gives an empty result.
    """
    cut = stored(cut_documents(docs, tokenizer, end_id, capacity))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_length = cut.where("loose > 0").groupBy("part", "loose").agg(F.count("*").alias("n"))
    counts = {r["loose"]: r["n"] for r in by_length.groupBy("loose").agg(F.sum("n").alias("n")).collect()}  # < capacity
    runs, sequences = best_fit_rounds(counts, capacity)
    loose_bases = by_length.select("part", "loose", F.sum("n").over(before.partitionBy("loose")).alias("loose_base"))
    full = cut.groupBy("part").agg(F.sum(F.size("lengths") - F.when(F.col("loose") > 0, 1).otherwise(0)).alias("n"))
    full_bases = full.select("part", F.sum("n").over(before).alias("full_base"))
    keys = (runs[:, 0] << 40) + runs[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                start, next_full = 0, sequences + r["full_rank"]
                for piece, (length, crc) in enumerate(zip(r["lengths"], r["crcs"])):
                    if length == capacity:
                        at, offset, next_full = next_full, 0, next_full + 1
                    else:
                        run = runs[np.searchsorted(keys, (length << 40) + r["loose_rank"], "right") - 1]
                        at, offset = int(run[3] + r["loose_rank"] - run[1]), int(run[4])
                    rows.append((r["doc_id"], piece, start, length, crc, at, offset))
                    start += length
            yield record_batch(
                rows, doc_id=pa.int64(), piece=pa.int32(), start=pa.int64(), length=pa.int64(), ids_crc32=pa.int64(),
                sequence_id=pa.int64(), offset=pa.int64(),
            )

    ranked = (
        cut.join(full_bases, "part", "left")
        .join(loose_bases, ["part", "loose"], "left")
        .withColumn("full_rank", F.col("full_rank") + F.coalesce("full_base", F.lit(0)))
        .withColumn("loose_rank", F.col("loose_rank") + F.coalesce("loose_base", F.lit(0)))
    )
    return ranked.select("doc_id", "loose_rank", "full_rank", "lengths", "crcs").mapInArrow(place, PLACED)


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack_documents(table(spark, folder, "documents"), tokenizer, end_id=2)
