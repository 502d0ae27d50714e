"""Corpus of token ids in flat binary files that training jobs can memory-map.

A corpus is a folder with three files for each range of documents:

* ``<part>.ids``: token ids, unsigned 16-bit integers, or 32-bit ones if the
  vocabulary needs them; little-endian and without any header;
* ``<part>.offsets``: unsigned 64-bit position of each document's first id in
  the part, and the part's length at the end;
* ``<part>.docs``: signed 64-bit document ids.

Parts follow each other in order of document id. The table returned beside
them lists the parts with their ``base``, the number of ids in all parts
before: a document's place in the corpus is its part's base plus its offset.
Bases are prefix sums of the parts' lengths, so all parts are written at once.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as filesystems
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stardepot.llm.shared import file_system, new_folder, partitions_for, record_batch, stored, table
from stardepot.llm.word_encoder import read_tokenizer, word_encoder

PART = "part int, name string, type string, n_docs long, n_tokens long"
NO_ID = np.iinfo(np.int64).min  # stands for a null document id in the files
TEXT_PER_PART = 32 << 20


def write_token_files(
    docs: DataFrame, tokenizer: str, end_id: int, folder: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and write the corpus to ``folder``: one row per part.

    ``tokenizer`` is the content of a ``tokenizers`` file. A null or empty
    text has only the end id. Repeated rows and ids are all written, next to
    each other. An empty table gives no part. A task that runs twice writes
    files of its own each time, and the table names those of one finished run.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        store, path = file_system(folder)
        store.create_dir(path)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        ids, lengths = [], [0]
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                ids += [NO_ID if i is None else i for i in batch.column(0).to_pylist()]
                for document in batch.column(1).to_pylist():
                    packed = encoder.encode(document) + end
                    out.write(packed)
                    lengths.append(len(packed) // encoder.dtype.itemsize)
        offsets = np.cumsum(lengths, dtype="<u8")
        for kind, values in (("offsets", offsets), ("docs", np.array(ids, "<i8"))):
            with store.open_output_stream(f"{path}/{name}.{kind}") as out:
                out.write(values.tobytes())
        if ids:
            row = [TaskContext.get().partitionId(), name, encoder.dtype.str, len(ids), int(offsets[-1])]
            yield record_batch(
                [row], part=pa.int32(), name=pa.string(), type=pa.string(), n_docs=pa.int64(), n_tokens=pa.int64()
            )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange(partitions_for(rows, "text", TEXT_PER_PART), "doc_id").sortWithinPartitions("doc_id")
    parts = stored(ordered.mapInArrow(write, PART))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def documents_in(folder: str, name: str, dtype: str) -> Iterator[tuple[int, int, np.ndarray]]:
    """Document id, offset and ids of each document of a part; files on a local or mounted disk are memory-mapped."""
    store, path = file_system(folder)

    def opened(kind: str, of: str) -> np.ndarray:
        file = f"{path}/{name}.{kind}"
        if isinstance(store, filesystems.LocalFileSystem):
            return np.memmap(file, of, "r")
        with store.open_input_file(file) as f:
            return np.frombuffer(f.read(), of)

    ids, offsets, docs = opened("ids", dtype), opened("offsets", "<u8").tolist(), opened("docs", "<i8").tolist()
    for doc, start, end in zip(docs, offsets[:-1], offsets[1:], strict=True):
        yield doc, start, ids[start:end]


def corpus_digests(parts: DataFrame, folder: str) -> DataFrame:
    """Read the corpus back: doc_id, start in the corpus, n_tokens and crc32 of the ids as 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                rows = [
                    (None if doc == NO_ID else doc, part["base"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                    for doc, start, ids in documents_in(folder, part["name"], part["type"])
                ]
                yield record_batch(
                    rows, doc_id=pa.int64(), start=pa.int64(), n_tokens=pa.int64(), ids_crc32=pa.int64()
                )

    spread = parts.repartition(max(1, parts.count()), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files in the shared folder and report what they hold."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    target = new_folder(spark)
    parts = write_token_files(table(spark, folder, "documents"), tokenizer, 0, target)
    return corpus_digests(parts, target)
