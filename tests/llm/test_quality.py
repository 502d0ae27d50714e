"""The quality classifier on documents made up for the test: clean sentences against shouted symbols."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stardepot.llm.quality import held_out, score_quality, train_on_labels


@pytest.fixture(scope="module")
def corpus():
    random = np.random.default_rng(8)
    words = [f"word{i}" for i in range(300)]
    rows = []
    for doc in range(600):
        good = int(doc % 3 > 0)
        text = " ".join(random.choice(words, random.integers(30, 200)))
        rows.append((doc, text if good else text.upper().replace("1", "$").replace("2", "!!"), good))
    return rows


def frames(spark, rows, flip=False):
    """Documents and labels; with ``flip``, the labels of held-out documents are wrong."""
    docs = spark.createDataFrame([(doc, text, "old", 1.0) for doc, text, _ in rows], "doc_id long, text string, quality string, score double")
    labels = spark.createDataFrame([(doc, good) for doc, _, good in rows], "doc_id long, quality int")
    if flip:
        labels = labels.withColumn("quality", F.when(held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    return docs, labels


def test_held_out_documents_are_ranked_right_and_never_learnt_from(spark, corpus):
    docs, labels = frames(spark, corpus)
    model = train_on_labels(docs, labels)
    scored = score_quality(docs.withColumn("held", held_out(F.col("doc_id"))), model).collect()
    good = {doc: label for doc, _, label in corpus}
    held = [(r["score"], good[r["doc_id"]]) for r in scored if r["held"]]
    assert 100 < len(held) < 200 and all(0 <= score <= 1 for score, _ in held)
    assert np.mean([(score >= 0.7) == label for score, label in held]) > 0.95
    wrong = train_on_labels(*frames(spark, corpus, flip=True))
    assert all(np.array_equal(a, b) for a, b in zip(model.tables, wrong.tables, strict=True))


def test_odd_texts_and_tables(spark, corpus):
    docs, labels = frames(spark, corpus)
    model = train_on_labels(docs, labels)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 300_000), (3, "word " * 300_000), (None, " \n")], "doc_id long, text string")
    scores = {}
    for row in score_quality(odd, model).collect():
        scores.setdefault(row["doc_id"], set()).add(row["score"])
    assert scores[1] == scores[2] and len(scores[3]) == 1 and len(scores) == 4
    assert score_quality(odd.limit(0), model).count() == 0
    # Without labels every score is one half.
    assert {r["score"] for r in score_quality(odd, train_on_labels(docs, labels.limit(0))).collect()} == {0.5}
