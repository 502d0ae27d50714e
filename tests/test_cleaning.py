import math

import pytest
from pyspark.sql import functions as F

from golden import DUPLICATES, INVALID, LOADED_IDS, SOURCE_ROWS, frames
from stardepot import schema as S
from stardepot.operators.clean import MissingColumnError
from stardepot.plans.cleaning import audit, unknown_codes
from stardepot.plans.flights import FlightWarehouse, conform_records


@pytest.fixture(scope="module")
def wh(spark):
    return FlightWarehouse(*frames(spark))


def test_conform_keeps_every_row_and_normalises(wh):
    rows = wh.conformed.collect()
    assert len(rows) == SOURCE_ROWS
    by_id = {}
    for r in rows:
        by_id.setdefault(r.record_id, r)
    assert by_id[7].diverted == 0 and by_id[7].cancelled == 0
    assert by_id[17].departure_delay is None and by_id[17].taxi_out is None
    assert by_id[16].origin_airport == "AAA "
    assert by_id[12].destination_airport == "bbb"


def test_conform_defaults_absent_flags(spark, wh):
    without = wh.records.drop("diverted", "cancelled")
    out = conform_records(without)
    assert out.columns == list(S.FLIGHT_RECORD_NAMES)
    assert out.where("diverted <> 0 OR cancelled <> 0").count() == 0


def test_conform_fails_on_missing_column(wh):
    with pytest.raises(MissingColumnError):
        conform_records(wh.records.drop("distance"))


def test_deduplicate_keeps_smallest_record_id(wh):
    kept = sorted(r.record_id for r in wh.kept.collect())
    assert kept == [1, 3, 4, 5, 6, 7, 9, 11, 12, 16, 17]


def test_dropped_duplicates_pair_each_row_with_kept(wh):
    rows = sorted((r.record_id, r.kept_record_id) for r in wh.dropped.collect())
    assert rows == sorted(DUPLICATES.items())


def test_rejected_marks_each_bad_code(wh):
    rows = {r.record_id: (r.bad_airline, r.bad_origin, r.bad_destination) for r in wh.rejected.collect()}
    assert rows == INVALID


def test_unknown_codes_count_per_role(wh):
    rows = {(r.role, r.code): (r.records, r.first_year, r.first_month) for r in unknown_codes(wh.rejected).collect()}
    assert rows == {
        ("origin", "10001"): (1, 2015, 10),
        ("destination", "10002"): (1, 2015, 10),
        ("airline", "ZZ"): (1, 2015, 12),
        ("destination", "bbb"): (1, 2016, 1),
        ("origin", "AAA "): (1, 2015, 1),
    }


def test_loaded_fill_rules(wh):
    rows = {r.record_id: r for r in wh.loaded.collect()}
    assert sorted(rows) == LOADED_IDS
    assert rows[1].weather_delay == 0.0 and rows[1].departure_delay == -5.0
    assert rows[3].weather_delay == 25.0
    # cancelled flights keep their nulls and values
    assert rows[4].departure_delay is None and rows[4].arrival_delay is None and rows[4].distance == 500.0
    assert rows[5].departure_delay == 12.0 and rows[5].air_time is None
    # diverted, not cancelled: filled with 0
    assert rows[6].arrival_delay == 0.0 and rows[6].air_time == 0.0
    # null flags become 0 and then the operated fill applies; distance is never filled
    assert rows[7].departure_delay == 0.0 and rows[7].distance is None
    # NaN is missing, so it is filled like null
    assert rows[17].departure_delay == 0.0


def test_audit_balances(wh):
    row = audit(wh).first()
    assert row.source_rows == SOURCE_ROWS
    assert row.duplicates == len(DUPLICATES)
    assert row.invalid == len(INVALID)
    assert row.loaded == len(LOADED_IDS)
    assert row.source_rows == row.duplicates + row.invalid + row.loaded
    assert math.isclose(row.invalid_pct, 25.0)


def test_duplicates_across_partitions_are_removed(spark, wh):
    spread = wh.records.repartition(7)
    other = FlightWarehouse(spread, wh.carriers, wh.airfields)
    assert sorted(r.record_id for r in other.kept.collect()) == sorted(r.record_id for r in wh.kept.collect())


def test_date_dimension_attributes(wh):
    rows = wh.dim_date.orderBy("date_id").collect()
    assert [r.date_id for r in rows] == list(range(1, 8))
    assert [r.week for r in rows] == [1, 1, 6, 14, 40, 53, 53]
    assert rows[1].day_name == "Saturday" and rows[1].is_weekend is True
    assert rows[0].month_name == "January" and rows[0].quarter == 1
    assert rows[4].quarter == 4


def test_date_dimension_fails_on_two_weekdays(spark, wh):
    bad = wh.records.withColumn("day_of_week", F.when(F.col("record_id") == 2, 5).otherwise(F.col("day_of_week")))
    with pytest.raises(Exception, match="two reported weekdays"):
        FlightWarehouse(bad, wh.carriers, wh.airfields).dim_date.collect()


def test_date_dimension_fails_on_impossible_date(spark, wh):
    bad = wh.records.withColumn("day", F.when(F.col("record_id") == 4, 30).otherwise(F.col("day")))
    with pytest.raises(Exception):
        FlightWarehouse(bad, wh.carriers, wh.airfields).dim_date.collect()


def test_dimensions_keep_unused_members(wh):
    assert wh.dim_airlines.count() == 3
    airports = {r.iata_code: r for r in wh.dim_airports.collect()}
    assert airports["CCC"].latitude is None
    assert airports["BBB"].airport_name == 'South "Hub" Field '
    assert sorted(r.airport_id for r in airports.values()) == [1, 2, 3]


def test_reports_survive_an_impossible_date(spark, wh):
    from stardepot.plans.cleaning import late_records

    bad = wh.records.withColumn("day", F.when(F.col("record_id") == 4, 30).otherwise(F.col("day")))
    conformed = conform_records(bad)
    feb = {(r.year, r.month): r for r in late_records(conformed, 7).collect()}[(2015, 2)]
    assert feb.records == 2 and feb.late_records == 0 and feb.max_lag_days == 1
    from stardepot.plans.cleaning import mismatched_weekdays

    odd = conformed.withColumn("day_of_week", F.when(F.col("record_id") == 1, 3).otherwise(F.col("day_of_week")))
    rows = sorted((r.year, r.month, r.day, r.day_of_week, r.calendar_weekday, r.records)
                  for r in mismatched_weekdays(odd).collect())
    assert rows == [(2015, 1, 1, 3, 4, 1), (2015, 2, 30, 1, None, 1)]
