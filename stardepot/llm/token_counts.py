"""Token counts under a unigram model, by dynamic programming over a shared trie.

A unigram tokenizer splits a word into the vocabulary pieces with the highest
total log-probability. The best score of each prefix follows from those of
shorter prefixes, so words that begin alike share all the work on their common
start. The distinct words of a batch form a trie; it is walked depth first (the
words in sorted order), the forward scores of the current path stay on a stack,
and the piece count is read off where a word ends.

Counting needs no shuffle: every task counts its own documents.
"""

from __future__ import annotations

import base64
import functools
import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stardepot.llm.shared import record_batch, table

REMEMBERED = 1_000_000  # words whose counts a worker process keeps, about 150 MB with the longest of them
LONG_WORD = 100  # bytes from which a word's count isn't kept


def rank_scores(vocabulary: str) -> dict[bytes, float]:
    """Log-probability of each piece of a ranked vocabulary (lines of base64 piece and rank).

    Ranks follow frequency, so the probability of rank r is taken as
    proportional to 1 / (r + 1). These are assumed figures, not learnt ones:
    totals come close to those of the tokenizer the vocabulary belongs to, while
    single documents can differ by a tenth or more.
    """
    lines = [line.split() for line in vocabulary.splitlines() if line.strip()]
    total = math.log(sum(1 / (int(rank) + 1) for _, rank in lines))
    return {base64.b64decode(piece): -math.log(int(rank) + 1) - total for piece, rank in lines}


def count_pieces(words: Iterable[bytes], scores: dict[bytes, float]) -> dict[bytes, int]:
    """Pieces in the best split of each word; among equal scores the split with fewer pieces.

    A byte that no piece covers counts as a piece of its own, at a lower score
    than any piece has.
    """
    longest = max(map(len, scores), default=1)
    unknown = min(scores.values(), default=0.0) - 10
    counts: dict[bytes, int] = {}
    forward, last = [(0.0, 0)], b""  # of each prefix of ``last``: score, minus the number of pieces
    for word in sorted(set(words)):
        shared = len(os.path.commonprefix([word, last]))
        del forward[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            score, pieces = forward[end - 1]
            best = (score + scores.get(word[end - 1 : end], unknown), pieces - 1)
            for start in range(max(0, end - longest), end - 1):
                piece = scores.get(word[start:end])
                if piece is not None:
                    score, pieces = forward[start]
                    best = max(best, (score + piece, pieces - 1))
            forward.append(best)
        counts[word] = -forward[len(word)][1]
        last = word
    return counts


@functools.lru_cache(maxsize=1)
def _known(vocabulary: str) -> tuple[dict[bytes, float], dict[bytes, int]]:
    return rank_scores(vocabulary), {}


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_words and n_tokens of every whole text of ``docs(doc_id, text)``.

    Words start at each space and include it. A null or empty text has none.
    Further columns are ignored, repeated rows are counted each, and an empty
    table gives an empty result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, known = _known(vocabulary)
        for batch in batches:
            texts = [_words(text) for text in batch.column(1).to_pylist()]
            if len(known) > REMEMBERED:
                known.clear()
            new = count_pieces(set().union(*texts).difference(known), scores)
            known.update((word, pieces) for word, pieces in new.items() if len(word) < LONG_WORD)
            rows = [
                (doc, len(words), sum(known[word] if word in known else new[word] for word in words))
                for doc, words in zip(batch.column(0).to_pylist(), texts)
            ]
            yield record_batch(rows, doc_id=pa.int64(), n_words=pa.int64(), n_tokens=pa.int64())

    return docs.selectExpr("cast(doc_id as long)", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def _words(text: str | None) -> list[bytes]:
    """The text cut before every space."""
    if not text:
        return []
    first, *rest = text.encode().split(b" ")
    return [first] * bool(first) + [b" " + word for word in rest]


def count_corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as f:
        vocabulary = f.read()
    return count_tokens(table(spark, folder, "documents"), vocabulary)
