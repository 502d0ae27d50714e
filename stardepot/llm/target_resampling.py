"""Documents drawn so that the sample resembles a target corpus.

Both corpora are compared by their words, or runs of words, hashed into a fixed
number of buckets. A bucket gains where the target has more than its share, and
a document weighs the sum of its words' gains. Adding noise of the right shape
(Gumbel) before taking the highest scores draws without replacement, with
chances in proportion to the documents' likelihood ratios.

1. An untrained pre-tokeniser splits each text at everything that isn't part of
   a word and tells where the words are. Runs lie between the start of one word
   and the end of another. Their buckets are stored, so texts are read once.
2. Each task adds its buckets up to one histogram. All together make the gains,
   one number a bucket.
3. Weights and scores follow for each document by itself. Ranks come from
   sorted ranges, so no task sees all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import floor, log
from typing import Any
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardepot.llm.shared import record_batch, stored, table
from stardepot.operators.keys import number_rows

BUCKETS = 10_000
PERCENT = 10  # of the documents that are long enough
LEAST_WORDS = 20  # below this a document is never drawn
SEED = 2024
PIECE = 1 << 20  # characters split at a time

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BETWEEN = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def word_splitter() -> Any:
    """Pre-tokeniser that returns the words of a text with their offsets."""
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    return Split(Regex(WORD), behavior="removed", invert=True)


def runs_of_words(text: str | None, splitter: Any, longest: int = 1) -> Iterator[list[str]]:
    """All runs of 1 to ``longest`` words of a text, joined by single spaces; yields single words first, piece by piece.

    A-Z become lower case. Pieces end between words, and runs go on across them.
    """
    text = (text or "").encode().lower().decode()  # of bytes, only A-Z have a lower case
    start, spans = 0, []  # the last words before the piece
    while start < len(text):
        cut = _BETWEEN.search(text, start + PIECE)
        end = cut.start() if cut else len(text)
        words = splitter.pre_tokenize_str(text[start:end])
        yield [word for word, _ in words]
        if longest > 1:
            before = len(spans)
            spans += [(start + a, start + b) for _, (a, b) in words]
            for size in range(2, longest + 1):
                last = max(before, size - 1)
                pairs = zip(spans[last - size + 1 :], spans[last:])
                yield [_BETWEEN.sub(" ", text[first[0] : final[1]]) for first, final in pairs]
            spans = spans[len(spans) - longest + 1 :] if len(spans) >= longest else spans
        start = end


def hashed_runs(rows: DataFrame, key: str, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """``key``, n_words and the packed buckets of all runs of words, for every row of ``rows(key, text)``."""
    dtype = np.dtype("<u2" if buckets <= 1 << 16 else "<u4")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = word_splitter()
        for batch in batches:
            found = []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words, packed = 0, []
                for i, runs in enumerate(runs_of_words(text.as_py(), splitter, longest)):
                    words += len(runs) if i % longest == 0 else 0
                    packed.append(np.array([crc32(run.encode()) % buckets for run in runs], dtype).tobytes())
                found.append((name, words, b"".join(packed)))
            yield record_batch(found, **{key: batch.schema.field(0).type}, n_words=pa.int64(), runs=pa.binary())

    kind = rows.schema[key].dataType.simpleString()
    return stored(rows.select(key, "text").mapInArrow(split, f"{key} {kind}, n_words long, runs binary"))


def histogram(hashed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in ``hashed``; one number a bucket reaches the driver."""
    dtype = "<u2" if buckets <= 1 << 16 else "<u4"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for runs in batch.column(0):
                total += np.bincount(np.frombuffer(runs.as_buffer(), dtype), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counts = hashed.select("runs").mapInArrow(add, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in counts.collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of each bucket's share of the target over that of the source, rounded down."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    ratios = (((t + 1) * all_source) / ((s + 1) * all_target) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([floor(1000 * log(ratio)) for ratio in ratios], np.int64)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, longest: int = 1, buckets: int = BUCKETS, seed: int = SEED
) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of ``docs(doc_id, text)``.

    ``n_features`` counts the runs of 1 to ``longest`` words, and ``weight`` adds
    up their gains towards the texts of ``target``. The ``percent`` of all
    documents of ``LEAST_WORDS`` words or more that score highest are drawn and
    ranked from 1, equal scores by id; all others have a null rank. The noise
    depends on ``seed`` and the id only, so a draw can be repeated.

    Null and empty texts have no words and weigh 0. Repeated rows count and are
    drawn each, and a null id counts as the smallest. Further columns are
    ignored. An empty table gives an empty result, and with an empty target
    rare words gain.
    """
    hashed = hashed_runs(docs, "doc_id", longest, buckets)
    wanted = hashed_runs(target.select(F.lit(0).alias("item"), "text"), "item", longest, buckets)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(histogram(hashed, buckets), histogram(wanted, buckets)))
    width = 2 if buckets <= 1 << 16 else 4

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(gains.value[np.frombuffer(runs.as_buffer(), f"<u{width}")].sum()) for runs in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(weights, pa.int64()), batch.column(3)], ["doc_id", "n_words", "weight", "n_features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    sized = hashed.select("doc_id", "n_words", "runs", (F.octet_length("runs") / width).cast("long").alias("n_features"))
    weighed = sized.mapInArrow(weigh, f"doc_id {kind}, n_words long, weight long, n_features long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    scored = stored(weighed.withColumn("score", score).select("doc_id", "n_words", "n_features", "weight", "score"))

    able = scored.where(F.col("n_words") >= LEAST_WORDS)
    drawn = able.count() * percent // 100
    ranked = number_rows(able.withColumn("order", F.struct(-F.col("score"), "doc_id")), "order", "rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).union(
        scored.where(F.col("n_words") < LEAST_WORDS).select(*columns, F.lit(None).cast("long"))
    )


def resample_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with those drawn towards the benchmark's words ranked."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
