"""Numeric airport ids made up for the test stand in for codes that are known, and have to be told again."""

from pyspark.sql import functions as F

from golden import frames
from stardepot.plans.code_recovery import recover_codes, recovered_flights
from stardepot.plans.flights import FlightWarehouse, read_sources


def test_hidden_codes_are_recovered_and_unsure_ids_stay_rejected(spark, data_root):
    src = read_sources(spark, f"{data_root}/sf0.01")
    known = src.records.where("year = 2024 or month <> 10").where("not origin_airport rlike '^[0-9]+$'")
    hidden = lambda c: F.when((F.col("year") == 2024) & (F.col("month") <= 3), F.concat(F.lit("9"), F.pmod(F.xxhash64(c), F.lit(10**9)))).otherwise(F.col(c))
    records = known.withColumns({c: hidden(c) for c in ("origin_airport", "destination_airport")})
    truth = {r[0]: r[1] for r in src.airfields.select(F.concat(F.lit("9"), F.pmod(F.xxhash64("iata_code"), F.lit(10**9))), "iata_code").collect()}

    wh = FlightWarehouse(records, src.carriers, src.airfields)
    codes = recover_codes(wh).checkpoint()
    found = {r["id"]: r["airport"] for r in codes.collect()}
    assert len(found) > 300
    assert all(truth[i] == airport for i, airport in found.items())

    # Exactly the flights between recovered airports are loaded, as they would have been under their codes.
    full = FlightWarehouse(known, src.carriers, src.airfields).loaded.where("year = 2024 and month <= 3")
    want = full.where(F.col("origin_airport").isin(*found.values()) & F.col("destination_airport").isin(*found.values()))
    added = recovered_flights(wh, codes)
    assert sorted(r.record_id for r in added.select("record_id").collect()) == sorted(r.record_id for r in want.select("record_id").collect())


def test_a_few_flights_prove_nothing(spark):
    wh = FlightWarehouse(*frames(spark))
    codes = recover_codes(wh)
    assert codes.count() == 0 and recovered_flights(wh, codes).count() == 0
