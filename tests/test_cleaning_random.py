"""The cleaning steps agree with a plain-Python version on random rows with nulls, copies and bad codes."""

import math
import random

from golden import record
from stardepot import schema as S
from stardepot.plans.flights import FlightWarehouse

KEY = [S.FLIGHT_RECORD_NAMES.index(k) for k in S.FLIGHT_KEY]
IDX = {n: i for i, n in enumerate(S.FLIGHT_RECORD_NAMES)}


def random_rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for rid in range(1, n + 1):
        day = rnd.randint(1, 4)
        rows.append(record(
            rid, 2024, 3, day, [5, 6, 7, 1][day - 1], rnd.choice(["AA", "BB", "ZZ", "aa"]),
            rnd.choice([1, 2, None]), rnd.choice(["AAA", "BBB", "CCC", "AAA "]), rnd.choice(["AAA", "BBB", "XXX"]),
            dep=rnd.choice([None, math.nan, -3.0, 0.0, 12.0, 45.0]), arr=rnd.choice([None, 5.0, 20.0]),
            air=rnd.choice([None, 60.0]), dist=rnd.choice([None, 300.0]), div=rnd.choice([0, 1, None]),
            cx=rnd.choice([0, 0, 0, 1, None]), weather=rnd.choice([None, 3.0]),
        ))
    # exact copies of some rows, landed again
    rows += [rows[rnd.randrange(len(rows))] for _ in range(40)]
    rnd.shuffle(rows)
    return rows


def brute(rows, carriers, airports):
    def clean(v):
        return None if isinstance(v, float) and math.isnan(v) else v

    best = {}
    for row in rows:
        k = tuple(row[i] for i in KEY)
        if k not in best or row[IDX["record_id"]] < best[k][IDX["record_id"]]:
            best[k] = row
    kept = sorted(r[IDX["record_id"]] for r in best.values())
    dropped = len(rows) - len(best)
    loaded = {}
    for row in best.values():
        ok = (row[IDX["airline_code"]] in carriers and row[IDX["origin_airport"]] in airports
              and row[IDX["destination_airport"]] in airports)
        if not ok:
            continue
        cx = row[IDX["cancelled"]] or 0
        dep = clean(row[IDX["departure_delay"]])
        if cx == 0 and dep is None:
            dep = 0.0
        loaded[row[IDX["record_id"]]] = (cx, dep)
    return kept, dropped, loaded


def test_cleaning_matches_brute_force(spark):
    carriers = [("AA", "Alpha Air"), ("BB", "Beta Air")]
    airports = [("AAA", "A", None, None, None, None, None), ("BBB", "B", None, None, None, None, None),
                ("CCC", "C", None, None, None, None, None)]
    for seed in (1, 2):
        rows = random_rows(seed)
        wh = FlightWarehouse(
            spark.createDataFrame(rows, S.FLIGHT_RECORD_SCHEMA).repartition(5),
            spark.createDataFrame(carriers, "iata_code string, airline_name string"),
            spark.createDataFrame(airports, "iata_code string, airport_name string, city string, state string, "
                                            "country string, latitude double, longitude double"),
        )
        kept, dropped, loaded = brute(rows, {"AA", "BB"}, {"AAA", "BBB", "CCC"})
        assert sorted(r.record_id for r in wh.kept.collect()) == kept
        assert wh.dropped.count() == dropped
        got = {r.record_id: (r.cancelled, r.departure_delay) for r in wh.loaded.collect()}
        assert got == loaded
