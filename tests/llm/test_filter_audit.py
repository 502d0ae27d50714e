"""The filter audit against running all orders one after another, on small rows made up for the test."""

import re
from collections import Counter
from itertools import permutations

import numpy as np

from stardepot.llm.filter_audit import audit_filters, removal_ranges

SCHEMA = "doc_id long, text string, lang string, mask int, good string"  # extra columns named like results


def failures(doc, docs):
    text = doc[1] or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    found = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": any(other[0] < doc[0] and (other[1] or "") == text for other in docs),
    }
    return {name for name, fails in found.items() if fails}


def expected(docs, labels):
    rows, failed = {}, [failures(doc, docs) for doc in docs]
    for part in {doc[2] or "" for doc in docs}:
        here = [i for i, doc in enumerate(docs) if (doc[2] or "") == part]
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = here
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in failed[i]]
                earlier = sum(name in failed[i] for i in here) - len(gone)
                left = [i for i in left if i not in gone]
                shapley[name] += len(gone)
                marks = [labels.get(docs[i][0], (0, 0)) for i in gone]
                only = sum(failed[i] == {name} for i in here)
                rows[part, order, step] = [len(left), len(gone), earlier, only, sum(m[0] == 1 for m in marks), sum(m[1] == 1 for m in marks)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return rows


def test_audit_equals_all_orders_run_in_turn(spark):
    random = np.random.default_rng(1)
    docs = []
    for i in range(120):
        words = random.choice([f"w{j}" for j in range(400)], random.choice([20, 99, 100, 300]))
        text = random.choice([" ", "\t", "\n \v"]).join(random.choice(words[:60], len(words)) if i % 3 == 0 else words)
        text = text.upper() if i % 5 == 0 else text + (" a|b" if i % 4 == 0 else "")
        docs.append((i, text, str(random.choice(["en", "de"])), 1, "x"))
    docs += [(200 + i, docs[i * 3][1], "de", 1, "x") for i in range(30)]
    docs += [(300, None, None, 1, "x"), (301, "", None, 1, "x"), (302, " \r\f", "", 1, "x"), (303, "é" * 5000 + " x" * 90_000, "en", 1, "x"), (303, "é" * 5000 + " x" * 90_000, "en", 1, "x")]
    labels = {i: (int(random.integers(2)), int(random.integers(2))) for i in range(0, 230, 2)} | {1: (None, 1)}
    labelled = spark.createDataFrame([(i, *pair) for i, pair in labels.items()], "doc_id long, quality int, toxic int")
    frame = spark.createDataFrame(docs, SCHEMA)
    found = audit_filters(frame, labelled)
    assert {tuple(row)[:3]: list(row)[3:] for row in found.collect()} == expected(docs, labels)
    assert audit_filters(frame.limit(0), labelled).count() == 0


def test_ranges_cover_each_order_once():
    for mask in range(1, 32):
        ranks = [rank for m, _, start, stop in removal_ranges() if m == mask for rank in range(start, stop)]
        assert sorted(ranks) == list(range(120))
