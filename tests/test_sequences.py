import random

from pyspark.sql import functions as F

from stardepot.operators.sequences import carry_forward, longest_runs


def brute(events):
    out = {}
    for ent in sorted({e[0] for e in events}):
        seq = sorted((e for e in events if e[0] == ent), key=lambda e: (e[1], e[2]))
        best = cur = 0
        for e in seq:
            cur = cur + 1 if e[3] else 0
            best = max(best, cur)
        out[ent] = (len(seq), sum(1 for e in seq if e[3]), best)
    return out


def test_longest_runs_match_brute_force(spark):
    rnd = random.Random(3)
    events = []
    for i in range(1500):
        ent = f"T{rnd.randrange(12)}"
        events.append((ent, rnd.randrange(20), i, rnd.random() < 0.6))
    df = spark.createDataFrame(events, "ent string, chunk int, pos int, flag boolean")
    got = {r.ent: (r.events, r.flagged_events, r.longest_run)
           for r in longest_runs(df, "ent", ["chunk"], ["pos"], F.col("flag")).collect()}
    assert got == brute(events)


def test_longest_runs_span_chunks(spark):
    events = [("A", 1, 1, True), ("A", 1, 2, True), ("A", 2, 1, True), ("A", 3, 1, True), ("A", 3, 2, False),
              ("A", 4, 1, True)]
    df = spark.createDataFrame(events, "ent string, chunk int, pos int, flag boolean")
    r = longest_runs(df, "ent", ["chunk"], ["pos"], F.col("flag")).first()
    assert (r.events, r.flagged_events, r.longest_run) == (6, 5, 4)


def test_values_are_carried_over_chunks(spark):
    rnd = random.Random(5)
    rows = [(rnd.randrange(4), rnd.randrange(9), i, rnd.choice([None, None, None, i])) for i in range(300)]
    df = spark.createDataFrame(rows, "ent int, chunk int, pos int, v int")
    want = {}
    for ent in range(4):
        last = None
        for _, chunk, pos, v in sorted((r for r in rows if r[0] == ent), key=lambda r: r[1:3]):
            want[pos] = (last, v if v is not None else last)
            last = want[pos][1]
    for own in (False, True):
        got = carry_forward(df, "ent", ["chunk"], ["pos"], F.col("v"), "carried", own)
        assert {r.pos: r.carried for r in got.collect()} == {pos: pair[own] for pos, pair in want.items()}
