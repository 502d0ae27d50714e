"""From landed documents to training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns a DataFrame,
which is written as Parquet and read again for the next one. All but the last
return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardepot.llm.decontaminate import find_benchmark_passages
from stardepot.llm.minhash_dedup import near_duplicates
from stardepot.llm.packing import pack_documents
from stardepot.llm.quality import THRESHOLD, score_quality, train_on_labels
from stardepot.llm.shared import stored, table
from stardepot.llm.suffix_dedup import remove_repeats
from stardepot.llm.word_encoder import read_tokenizer


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, grades as good."""
    model = train_on_labels(docs, table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where(F.col("score") >= THRESHOLD).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of texts that share 80 % of their five-word runs.

    Rows that repeat both id and text are kept once.
    """
    others = near_duplicates(docs, words=5, percent=80).where("not kept").select("doc_id")
    kept = docs.join(others.hint("merge"), "doc_id", "left_anti")
    return kept.dropDuplicates(["doc_id", "text"]).select(docs.columns)


def _counted(cut: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with n_chars of the texts as they are now."""
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return _counted(remove_repeats(docs), docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return _counted(find_benchmark_passages(docs, table(spark, sf_dir, "benchmark"), remove=True), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 1,024."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack_documents(docs, tokenizer, end_id=2)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
