"""Benchmark decontamination with an FM-index of each shard of the corpus.

Benchmark items are cut into windows of ten words; a document word inside any
occurrence of a window is a hit. Instead of scanning documents for windows, each
task indexes its documents and looks the windows up:

1. Words become symbols. Words that no benchmark item has can't be part of an
   occurrence; they and the ends of documents separate runs of known words.
   Runs shorter than the shortest window are left out.
2. The runs of a shard are sorted by suffix. The Burrows-Wheeler transform goes
   into a wavelet matrix, which counts a symbol before any row in a few steps.
3. All windows are searched backwards at once, last word first. The rows found
   lead to text positions by walking to the nearest sampled one.
4. Positions become covered spans of words, merged where they overlap.

Documents never leave their task, so nothing is shuffled. A benchmark too large
for one task's memory is searched part by part, each adding to what was found.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import repeat
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stardepot.llm.shared import stored, table

WINDOW = 10
SHARD_WORDS = 4_000_000  # words that one index covers, about 100 MB while it is built
BENCHMARK_BYTES = 64 << 20  # benchmark text that every task can hold at once
SAMPLING = 8  # every so many positions of the text are kept for locating rows

_WORD_BYTES = bytearray(b" " * 256)  # A-Z become lower case, separators become spaces
_WORD_BYTES[48:58], _WORD_BYTES[65:91], _WORD_BYTES[97:123] = b"0123456789", string.ascii_lowercase.encode(), string.ascii_lowercase.encode()
_WORD_BYTES[128:] = range(128, 256)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of digits, letters and non-ASCII characters."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class Phrases(NamedTuple):
    """The benchmark's distinct windows, with the items that have them."""

    vocabulary: dict[bytes, int]  # word: symbol from 1
    symbols: np.ndarray  # a row per window, filled up with 0 on the left
    items: list[list[int]]  # of each window

    @classmethod
    def of(cls, texts: list[tuple[int, str | None]], window: int = WINDOW) -> Phrases:
        vocabulary: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[int]] = {}
        for item, text in texts:
            ids = [vocabulary.setdefault(word, len(vocabulary) + 1) for word in words_of(text)]
            for start in range(max(1, len(ids) - window + 1) if ids else 0):
                found.setdefault(tuple(ids[start : start + window]), set()).add(item)
        rows = [(0,) * (window - len(ids)) + ids for ids in found]
        return cls(vocabulary, np.array(rows, np.int64).reshape(-1, window), [sorted(x) for x in found.values()])


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in order; each 0 ends them and differs from every other 0."""
    zeros = text == 0
    rank = np.where(zeros, np.cumsum(zeros) - 1, text + zeros.sum())
    step = 1
    while True:
        following = np.zeros(len(text), np.int64)
        following[:-step] = rank[step:]
        order = np.lexsort((following, rank))
        new = (np.diff(rank[order]) != 0) | (np.diff(following[order]) != 0)
        rank = np.empty(len(text), np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(new)))
        if new.all():
            return order
        step *= 2


class FmIndex:
    """Full-text index of an array of symbols that ends with 0; zeros separate its parts."""

    def __init__(self, text: np.ndarray) -> None:
        order = suffix_order(text)
        self.last = text[order - 1]  # the symbol before each suffix
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text))))  # rows before each symbol
        # Walks stop at sampled positions; the first one of a part always is.
        sampled = (order % SAMPLING == 0) | (self.last == 0)
        self.sample = np.where(sampled, order, -1)
        self.levels: list[tuple[int, np.ndarray, int]] = []  # wavelet matrix: bit, zeros before each row, zeros
        symbols = self.last
        for bit in reversed(range(int(text.max(initial=1)).bit_length())):
            ones = (symbols >> bit & 1).astype(bool)
            zeros = np.concatenate(([0], np.cumsum(~ones))).astype(np.int32)
            self.levels.append((bit, zeros, int(zeros[-1])))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that put each symbol before the suffix at or after each row."""
        start = np.zeros_like(rows)
        for bit, zeros, total in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            start = np.where(one, total + start - zeros[start], zeros[start])
            rows = np.where(one, total + rows - zeros[rows], zeros[rows])
        return self.first[symbols] + rows - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and text position of every occurrence; phrases are filled up with 0 on the left."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for column in phrases.T[::-1]:
            go = np.flatnonzero((column > 0) & (column < len(self.first) - 1) & (low < high))
            high[(column >= len(self.first) - 1)] = 0
            low[go], high[go] = self.step(column[go], low[go]), self.step(column[go], high[go])
        number = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), number)
        rows = np.arange(len(phrase)) - np.repeat(np.cumsum(number) - number, number) + np.repeat(low, number)
        walked = np.zeros(len(rows), np.int64)
        while len(going := np.flatnonzero(self.sample[rows] < 0)):
            rows[going] = self.step(self.last[rows[going]], rows[going])
            walked[going] += 1
        return phrase, self.sample[rows] + walked


class Hits(NamedTuple):
    n_words: int
    spans: list[tuple[int, int]]  # covered words, from and up to
    items: list[int]


def find_phrases(texts: list[str | None], phrases: Phrases) -> list[Hits]:
    """Hits of each text, from one index over all of them."""
    known = phrases.vocabulary.get
    symbols, lengths = [np.zeros(1, np.int32)], []
    for text in texts:
        words = words_of(text)
        lengths.append(len(words))
        symbols += [np.fromiter(map(known, words, repeat(0)), np.int32, len(words)), np.zeros(1, np.int32)]
    text = np.concatenate(symbols)
    starts = np.cumsum([1, *(n + 1 for n in lengths)])
    hits = [Hits(n, [], []) for n in lengths]
    shortest = int((phrases.symbols > 0).sum(1).min(initial=WINDOW))
    ends = np.flatnonzero(text == 0)
    long = np.flatnonzero(np.diff(ends) > shortest)
    if not len(long) or not len(phrases.symbols):
        return hits
    sizes = (ends[long + 1] - ends[long]).astype(np.int64)  # of the runs, with the 0 behind them
    kept = np.arange(sizes.sum()) + np.repeat(ends[long] + 1 - (np.cumsum(sizes) - sizes), sizes)
    phrase, place = FmIndex(text[kept].astype(np.int64)).search(phrases.symbols)
    place = kept[place]
    change = np.bincount(place, minlength=len(text) + 1) - np.bincount(
        place + (phrases.symbols[phrase] > 0).sum(1), minlength=len(text) + 1
    )
    covered = np.concatenate(([0], np.cumsum(change) > 0)).astype(np.int8)
    edges = np.flatnonzero(np.diff(covered)).reshape(-1, 2)
    for doc, (start, end) in zip(np.searchsorted(starts, edges[:, 0], "right") - 1, edges.tolist()):
        hits[doc].spans.append((start - int(starts[doc]), end - int(starts[doc])))
    pairs = np.unique(np.stack((np.searchsorted(starts, place, "right") - 1, phrase)), axis=1)
    items: dict[int, set[int]] = {}
    for doc, number in pairs.T.tolist():
        items.setdefault(doc, set()).update(phrases.items[number])
    for doc, found in items.items():
        hits[doc].items.extend(sorted(found))
    return hits


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given spans of words."""
    data = text.encode()
    inside = np.frombuffer(data.translate(_WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([0], inside, [0])).astype(np.int8))).reshape(-1, 2)
    kept, at = [], 0
    for first, end in spans:
        kept.append(data[at : edges[first][0]])
        at = edges[end - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, remove: bool = False) -> DataFrame:
    """``docs`` with n_words, the covered ``spans`` of words and the ``items`` found in each whole text.

    With ``remove``, the spans are cut from the texts. ``benchmark`` has item_id
    and text; an item of fewer than ten words is one window, and one without
    words has none. Repeated items count once. Null texts have no words.
    Columns of ``docs`` named like a result are replaced, the others stay. An
    empty table of documents gives an empty result, and an empty benchmark no hits.
    """
    items = benchmark.where("item_id is not null").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 if size <= BENCHMARK_BYTES else ceil(2 * size / BENCHMARK_BYTES)
    docs = docs.drop("n_words", "spans", "items")
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        phrases = Phrases.of([tuple(row) for row in some.collect()])
        # Stored in between, so that a task holds one part of the benchmark at a time.
        docs = _search(stored(docs) if part else docs, phrases, remove and part == parts - 1)
    return docs


def joined_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` in order, with those that overlap or touch made one."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def _search(docs: DataFrame, phrases: Phrases, remove: bool) -> DataFrame:
    """``docs`` with the hits of ``phrases``, added to those of an earlier search."""
    shared = docs.sparkSession.sparkContext.broadcast(phrases)
    kept = [name for name in docs.columns if name not in ("n_words", "spans", "items")]
    again, at = len(kept) < len(docs.columns), kept.index("text")
    found = "n_words long, spans array<struct<start: long, end: long>>, items array<long>"
    types = [pa.int64(), pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})), pa.list_(pa.int64())]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            texts = [text for batch in batches for text in batch.column("text").to_pylist()]
            hits = find_phrases(texts, shared.value)
            done = 0
            for batch in batches:
                some, columns = hits[done : done + len(batch)], batch.select(kept).columns
                if again:
                    earlier = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
                    some = [
                        Hits(h.n_words, joined_spans([*h.spans, *((x["start"], x["end"]) for x in spans)]), sorted({*h.items, *items}))
                        for h, (spans, items) in zip(some, earlier)
                    ]
                if remove:
                    cut = [cut_words(t, h.spans) if h.spans else t for t, h in zip(texts[done:], some)]
                    columns[at] = pa.array(cut, pa.string())
                spans = [[{"start": a, "end": b} for a, b in h.spans] for h in some]
                more = [[h.n_words for h in some], spans, [h.items for h in some]]
                columns += [pa.array(values, kind) for values, kind in zip(more, types)]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "n_words", "spans", "items"])
                done += len(batch)

        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.column("text").nbytes // 6
            if size >= SHARD_WORDS:
                yield from results(waiting)
                waiting, size = [], 0
        yield from results(waiting)

    return docs.mapInArrow(search, StructType([*(docs.schema[name] for name in kept), *docs.sparkSession.createDataFrame([], found).schema.fields]))


def report_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
