"""Removal of old warehouse versions: what goes, what stays, and what readers see."""

import os
from datetime import date

from golden import frames, record
from stardepot.plans.flights import FlightWarehouse
from stardepot.plans.versions import WarehouseVersions, marked_history
from stardepot.sources.tables import committed_snapshots, read_published

ENDS = [date(2023, 4, 1), date(2023, 7, 1), date(2024, 4, 1), date(2024, 7, 1)]


def stored(versions):
    return set(os.listdir(f"{versions.root.removeprefix('file:')}/snapshots"))


def test_only_unneeded_versions_go(spark):
    records, carriers, airfields = frames(spark)
    versions = WarehouseVersions(spark)
    for n, end in enumerate(ENDS):
        some = records.where(f"record_id <= {(n + 1) * 5}")
        assert versions.publish(end, FlightWarehouse(some, carriers, airfields)) > 0
    snapshots = dict(versions.snapshots)
    reader = versions.read(ENDS[-1], "fact_flights")
    before = {end: sorted(versions.read(end, "fact_flights").collect()) for end in ENDS}

    # A removal that stopped after the first version's commit: the next one finishes it.
    versions._delete(f"{versions.root}/commits/{snapshots[ENDS[0]]}")
    kept = versions.remove_old(keep_days=91, in_use=[ENDS[1]])
    assert kept == set(ENDS[1:]) and stored(versions) == {snapshots[end] for end in kept}
    assert {end: sorted(versions.read(end, "fact_flights").collect()) for end in kept} == {end: before[end] for end in kept}

    assert versions.remove_old(keep_days=91, in_use=[ENDS[1]]) == kept
    assert versions.remove_old(keep_days=0) == {ENDS[-1]}
    assert versions.remove_old(keep_days=0) == {ENDS[-1]}
    assert stored(versions) == {snapshots[ENDS[-1]]} == set(committed_snapshots(spark, versions.root))
    assert sorted(reader.collect()) == sorted(read_published(spark, versions.root, "fact_flights").collect()) == before[ENDS[-1]]


def test_history_gives_each_version_the_records_it_keeps(spark):
    records, carriers, airfields = frames(spark)
    # Record 0 lands 200 days after the flight and then stands for it instead of record 1.
    late = spark.createDataFrame([record(0, 2015, 1, 1, 4, "AA", 1, "AAA", "BBB", landed_days=200)], records.schema)
    history = marked_history(FlightWarehouse(records.union(late), carriers, airfields)).collect()
    ids = lambda end: sorted(r.record_id for r in history if r.since <= end and (r.until is None or r.until > end))
    assert ids(date(2015, 4, 1)) == [1, 3, 4, 5, 16, 17]
    assert ids(date(2016, 4, 1)) == [0, 3, 4, 5, 6, 7, 9, 11, 12, 16, 17]
