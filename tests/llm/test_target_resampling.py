"""Resampling towards a target against a plain version, on small rows made up for the test."""

import hashlib
import re
from collections import Counter
from math import floor, log
from zlib import crc32

import numpy as np
import pytest

from stardepot.llm import target_resampling
from stardepot.llm.target_resampling import resample, runs_of_words, word_splitter

SCHEMA = "doc_id long, text string, weight string, rank int"  # extra columns named like results


def runs(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, longest):
    count = lambda texts: Counter(crc32(run.encode()) % 10_000 for text in texts for run in runs(text, longest)[1])
    s, t = count(text for _, text in docs), count(target)
    everything = lambda c: sum(c.values()) + 10_000
    gain = lambda b: floor(1000 * log((t[b] + 1) * everything(s) / ((s[b] + 1) * everything(t))))
    out, able = {}, []
    for doc, text in docs:
        words, found = runs(text, longest)
        weight = sum(gain(crc32(run.encode()) % 10_000) for run in found)
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))
        out[doc] = [len(found), weight, score, None]
        able += [(-score, doc)] * (len(words) >= 20)
    for rank, (_, doc) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        out[doc][3] = rank
    return out


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_plain_version(spark, longest):
    random = np.random.default_rng(5)
    words = ["the", "Cat", "İstanbul", "naïve", "42", "K", "x" * 70, *(f"w{i}" for i in range(300))]
    docs = [(i, random.choice([" ", ", ", "\n", "_-"]).join(random.choice(words, random.integers(1, 60)))) for i in range(200)]
    docs += [(500, None), (501, ""), (502, " ?! "), (503, "w1 " * 5000), (504, docs[0][1]), (505, "ab" * 50_000)]
    target = [" ".join(random.choice(words[:30], 40)) for _ in range(20)] + [None]
    frame = spark.createDataFrame([(*doc, "x", 1) for doc in docs], SCHEMA)
    aims = spark.createDataFrame([(i, text) for i, text in enumerate(target)], "item_id long, text string")
    found = {row[0]: list(row)[1:] for row in resample(frame, aims, 30, longest).collect()}
    assert found == expected(docs, target, 30, longest)
    assert resample(frame.limit(0), aims).count() == 0


def test_runs_go_on_across_pieces(monkeypatch):
    text = "One two, three four  five six-seven eight " * 3
    whole = Counter(run for part in runs_of_words(text, word_splitter(), 4) for run in part)
    assert whole == Counter(runs(text, 4)[1])
    for piece in (1, 5, 17):
        monkeypatch.setattr(target_resampling, "PIECE", piece)
        assert Counter(run for part in runs_of_words(text, word_splitter(), 4) for run in part) == whole
