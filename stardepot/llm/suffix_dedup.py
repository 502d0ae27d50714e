"""Removal of passages that repeat across documents, found by suffix sorting.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id. Sorting every suffix of a large corpus together is
out of reach, so equal strings are first brought to the same place:

1. Every string of ``LENGTH`` bytes is filed under its *print*, the smallest
   hash of the short strings in it. Equal strings have equal prints, and
   neighbouring strings mostly share one, so a text has a print every twenty
   bytes or so. Texts are kept in compressed blocks in the shared folder.
2. Prints that occur in one document only can't belong to a repeat. The others
   select the stretches of text that may repeat, an eighth of a usual corpus.
3. Stretches with the same print go to one shard. A shard sorts the suffixes of
   its text in two stages; neighbours in that order with a common prefix of
   ``LENGTH`` bytes are the same string, which stays in its first document.
4. Each block merges what was found and cuts its texts.

A stretch that recurs whole travels once from each block, for the first document
that has it, and is sorted once. This holds back passages that very many
documents share.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stardepot.llm.shared import file_system, new_folder, partitions_for, record_batch, stored, table
from stardepot.llm.suffix_array import repeats_previous, suffix_array

LENGTH = 50
GRAM = 16  # bytes under one hash
BLOCK_BYTES = 8 << 20  # text of a block
SHARD_BYTES = 4 << 20  # text per shard

_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]
_FOUND = "shard long, block string, docs binary, starts binary, sizes binary, text binary"


def prints(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of equal prints: where each starts, and the smallest hash of ``GRAM`` bytes in the ``LENGTH`` bytes there."""
    count, grams = len(text) - LENGTH + 1, LENGTH - GRAM + 1
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts, values = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for start in range(0, count, 1 << 15):  # pieces that stay in the processor's cache
        end = min(count, start + (1 << 15))
        size = end - start + grams - 1
        least = eight[start : start + size] * _FACTORS[0] + eight[start + 8 : start + 8 + size] * _FACTORS[1]
        least = (least ^ (least >> np.uint64(32))) * _FACTORS[2]
        width = 1
        while 2 * width <= grams:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < grams:
            least = np.minimum(least[: len(least) - (grams - width)], least[grams - width :])
        change = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        starts.append(change + start)
        values.append(least[change])
    return np.concatenate(starts), np.concatenate(values)


def among(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whether each value is one of the sorted ``wanted``; quick where few are."""
    mask = values.dtype.type((1 << 20) - 1)
    some = np.zeros(1 << 20, bool)
    some[wanted & mask] = True
    maybe = np.flatnonzero(some[values & mask])
    out = np.zeros(len(values), bool)
    if len(wanted):
        out[maybe] = wanted[np.minimum(np.searchsorted(wanted, values[maybe]), len(wanted) - 1)] == values[maybe]
    return out


class Block:
    """Rows of documents with their texts as one run of bytes."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows
        texts = [text or b"" for text in rows["text"].cast(pa.binary()).to_pylist()]
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.ids = np.array([np.iinfo(np.int64).max if i is None else i for i in rows["doc_id"].to_pylist()], np.int64)
        self.bounds = np.cumsum([0, *map(len, texts)])

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Print, row, start and number of strings of each run of strings with one print."""
        changes, values = prints(self.text)
        starts = np.union1d(changes, self.bounds[:-1])
        starts = starts[starts <= len(self.text) - LENGTH]
        rows = np.searchsorted(self.bounds, starts, "right") - 1
        ends = np.minimum(np.append(starts[1:], len(self.text)), self.bounds[rows + 1] - LENGTH + 1)
        valid = ends > starts
        found = values[np.searchsorted(changes, starts[valid], "right") - 1]
        return found, rows[valid], starts[valid], (ends - starts)[valid]


def _shard(found: np.ndarray, shards: int) -> np.ndarray:
    return (found >> np.uint64(32)) % np.uint64(shards)


def _write_blocks(docs: DataFrame, folder: str, shards: int) -> DataFrame:
    """Store the texts in blocks; returns the lower half of each distinct print by shard: shard, block, prints."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        store.create_dir(path)

        def block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
            name, rows = uuid.uuid4().hex, pa.Table.from_batches(batches)
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            with store.open_output_stream(f"{path}/{name}") as out, pa.ipc.new_file(out, rows.schema, options=options) as file:
                file.write_table(rows)
            found = np.unique(Block(rows).stretches()[0])
            shard = _shard(found, shards)
            order = np.argsort(shard, kind="stable")
            places, firsts = np.unique(shard[order], return_index=True)
            parts = np.split(found[order].astype("<u4"), firsts[1:]) if len(found) else []
            rows = [(int(s), name, part.tobytes()) for s, part in zip(places, parts)] or [(0, name, b"")]
            return record_batch(rows, shard=pa.int64(), block=pa.string(), prints=pa.binary())

        waiting, size = [], 0
        for batch in batches:
            step = max(1, int(BLOCK_BYTES / max(1, batch.nbytes) * len(batch)))
            for at in range(0, len(batch), step):
                waiting.append(batch.slice(at, step))
                size += waiting[-1].nbytes
                if size >= BLOCK_BYTES:
                    yield block(waiting)
                    waiting, size = [], 0
        if waiting:
            yield block(waiting)

    return stored(docs.mapInArrow(write, "shard long, block string, prints binary"))


def _shared_prints(found: DataFrame, shards: int) -> DataFrame:
    """For each row of ``found``, only the prints that other blocks have too."""

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for shard, members in groupby(rows, key=itemgetter(0)):
            _, blocks, packed = zip(*members)
            own = [np.frombuffer(p, "<u4") for p in packed]
            every = np.sort(np.concatenate(own))
            repeated = np.unique(every[1:][every[1:] == every[:-1]])
            out = [(shard, b, p[among(p, repeated)].tobytes()) for b, p in zip(blocks, own)]
            yield record_batch(out, shard=pa.int64(), block=pa.string(), prints=pa.binary())

    return found.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(common, found.schema)


def _select_stretches(shared: DataFrame, folder: str, shards: int) -> DataFrame:
    """Stretches that may repeat, by shard; and with a null shard, strings whose repeat the block itself has."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for name, members in groupby(rows, key=itemgetter(1)):
            wanted = np.concatenate([np.frombuffer(p, "<u4").astype(np.uint64) + (np.uint64(s) << np.uint64(32)) for s, _, p in members])
            block = Block(read_block(folder, name))
            found, at, starts, sizes = block.stretches()
            keys = (_shard(found, shards) << np.uint64(32)) + (found & np.uint64(2**32 - 1))
            order = np.lexsort((at, found))
            same = found[order][1:] == found[order][:-1]
            twice = np.zeros(len(found), bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            maybe = np.flatnonzero(twice | among(keys, np.sort(wanted)))
            docs, data = block.ids[at], block.text.tobytes()
            first: dict[bytes, int] = {}
            texts = [data[a : a + n + LENGTH - 1] for a, n in zip(starts[maybe].tolist(), sizes[maybe].tolist())]
            for text, doc in zip(texts, docs[maybe].tolist()):
                first[text] = min(first.get(text, doc), doc)
            earliest = docs[maybe] == np.array([first[text] for text in texts], docs.dtype)
            local, travel = maybe[~earliest], np.flatnonzero(earliest)
            out = [(None, name, b"", starts[local].astype("<i8").tobytes(), sizes[local].astype("<i8").tobytes(), b"")]
            shard = _shard(found[maybe[travel]], shards).astype(np.int64)
            travel = travel[np.argsort(shard, kind="stable")]
            shard = np.sort(shard)
            for part in np.split(travel, np.flatnonzero(np.diff(shard)) + 1) if len(travel) else []:
                rows_of = maybe[part]
                packed = [x[rows_of].astype("<i8").tobytes() for x in (docs, starts, sizes)]
                out.append((int(_shard(found[rows_of[:1]], shards)[0]), name, *packed, b"".join([texts[i] for i in part])))
            yield _found(out)

    return stored(shared.repartition(shards, "block").sortWithinPartitions("block").mapInArrow(select, _FOUND))


def _found(rows: list[tuple]) -> pa.RecordBatch:
    return record_batch(
        rows, shard=pa.int64(), block=pa.string(), docs=pa.binary(), starts=pa.binary(), sizes=pa.binary(), text=pa.binary()
    )


def repeated_strings(text: np.ndarray, docs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the string at each position of ``text`` as well.

    The text consists of stretches; number i belongs to ``docs[i]`` and has
    ``sizes[i]`` strings, the last of which ends where the next stretch starts.
    """
    lengths = sizes + LENGTH - 1
    begins = np.cumsum(lengths) - lengths
    stretch = np.repeat(np.arange(len(sizes)), lengths)
    whole = np.arange(len(text)) - begins[stretch] < sizes[stretch]
    ordered = suffix_array(text)
    ordered = ordered[whole[ordered]]
    heads = np.flatnonzero(~repeats_previous(text, ordered, LENGTH))
    owner = docs[stretch[ordered]]
    least = np.repeat(np.minimum.reduceat(owner, heads), np.diff(heads, append=len(ordered)))
    repeated = np.zeros(len(text), bool)
    repeated[ordered] = owner > least
    return repeated


def repeated_runs(data: bytes, docs: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretch, first string and number of strings of each run that a smaller document has; equal stretches are sorted once."""
    ends = np.cumsum(sizes + LENGTH - 1).tolist()
    places: dict[bytes, int] = {}
    place = np.array([places.setdefault(data[a:b], len(places)) for a, b in zip([0, *ends], ends)], np.int64)
    first = np.full(len(places), np.iinfo(np.int64).max)
    np.minimum.at(first, place, docs)
    lengths = np.array([len(text) for text in places], np.int64)
    repeated = repeated_strings(np.frombuffer(b"".join(places), np.uint8), first, lengths - LENGTH + 1)
    # One value for each string, and a False behind each stretch.
    stretch = np.repeat(np.arange(len(sizes)), sizes + 1)
    inside = np.arange(len(stretch)) - (np.cumsum(sizes + 1) - sizes - 1)[stretch]
    found = repeated[(np.cumsum(lengths) - lengths)[place[stretch]] + inside] | (docs > first[place])[stretch]
    found &= inside < sizes[stretch]
    starts, stops = np.flatnonzero(np.diff(found, prepend=False)).reshape(-1, 2).T
    return stretch[starts], inside[starts], stops - starts


def _sort_shards(stretches: DataFrame, shards: int) -> DataFrame:
    """Strings to remove from each block, in the form of ``_FOUND`` with a null shard."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, members in groupby(rows, key=itemgetter(0)):
            _, blocks, docs, starts, sizes, texts = zip(*members)
            ids, at, number = (np.frombuffer(b"".join(x), "<i8") for x in (docs, starts, sizes))
            stretch, begin, length = repeated_runs(b"".join(texts), ids, number)
            begin = begin + at[stretch]
            cuts = np.searchsorted(stretch, np.cumsum([0, *(len(packed) // 8 for packed in docs)])).tolist()
            out = [
                (None, block, b"", begin[a:b].astype("<i8").tobytes(), length[a:b].astype("<i8").tobytes(), b"")
                for block, a, b in zip(blocks, cuts, cuts[1:])
                if a < b
            ]
            yield _found(out)

    return stretches.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(sort, _FOUND)


def read_block(folder: str, name: str) -> pa.Table:
    store, path = file_system(folder)
    with store.open_input_file(f"{path}/{name}") as source:
        return pa.ipc.open_file(source).read_all()


def covered(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` places lie in any of the ranges."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    apart = starts[1:] > ends[:-1]
    change = np.zeros(length + 1, np.int8)
    if len(starts):
        change[starts[np.concatenate(([True], apart))]] = 1
        change[ends[np.concatenate((apart, [True]))]] = -1
    return np.cumsum(change[:-1], dtype=np.int8).view(bool)


def remove_repeats(docs: DataFrame, texts: bool = True) -> DataFrame:
    """``docs`` with repeated passages cut out, n_bytes, n_removed, n_spans and kept_sha256.

    Texts count as UTF-8 bytes, null ones as empty; all are judged as they came
    in. ``kept_sha256`` is the digest of the remaining bytes. In the ``text``
    returned, characters cut in half are dropped; with ``texts`` false that
    column is left out. Rows with one id count as one document, and a null id
    as a document after all others. Further columns stay, except those named
    like a result. An empty table gives an empty result.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept_sha256")
    folder, shards = new_folder(docs.sparkSession), partitions_for(docs, "text", SHARD_BYTES)
    stretches = _select_stretches(_shared_prints(_write_blocks(docs, folder, shards), shards), folder, shards)
    removed = stretches.where("shard is null").union(_sort_shards(stretches.where("shard is not null"), shards))
    names = docs.columns if texts else [c for c in docs.columns if c != "text"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for name, members in groupby(rows, key=itemgetter(0)):
            _, starts, sizes = zip(*members)
            block = Block(read_block(folder, name))
            starts, sizes = (np.frombuffer(b"".join(x), "<i8") for x in (starts, sizes))
            gone, out, kept = covered(starts, starts + sizes + LENGTH - 1, len(block.text)), [], []
            for a, b in zip(block.bounds.tolist(), block.bounds[1:].tolist()):
                inside, text = gone[a:b], block.text[a:b]
                rest = text[~inside].tobytes()
                spans = int(np.count_nonzero(np.diff(inside, prepend=False) & inside))
                out.append((b - a, int(inside.sum()), spans, hashlib.sha256(rest).hexdigest()))
                kept.append(rest.decode(errors="ignore"))
            made = record_batch(out, n_bytes=pa.int64(), n_removed=pa.int64(), n_spans=pa.int64(), kept_sha256=pa.string())
            columns = [pa.array(kept) if c == "text" else block.rows[c].combine_chunks() for c in names]
            yield pa.RecordBatch.from_arrays([*columns, *made.columns], [*names, *made.schema.names])

    schema = StructType([docs.schema[c] for c in names])
    for column, kind in (("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept_sha256", "string")):
        schema.add(column, kind)
    ordered = removed.select("block", "starts", "sizes").repartition(shards, "block").sortWithinPartitions("block")
    return ordered.mapInArrow(cut, schema)


def report_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What suffix deduplication removes from every document."""
    return remove_repeats(table(spark, folder, "documents").select("doc_id", "text"), texts=False)
