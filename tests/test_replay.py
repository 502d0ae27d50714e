"""Rejected flights join the fact once their airport is listed, and only once."""

from golden import INVALID, LOADED_IDS, frames
from stardepot.plans.flights import FlightWarehouse
from stardepot.plans.replay import load_keeping_rejects, replay_rejects, stored_fact, stored_rejects


def ids(df):
    return sorted(r.record_id for r in df.select("record_id").collect())


def test_replay_adds_what_the_full_list_knows(spark, scratch):
    r, c, a = frames(spark)
    first = load_keeping_rejects(spark, FlightWarehouse(r, c, a.where("iata_code <> 'CCC'")), scratch)
    assert ids(first) == [1, 3, 7, 17]
    assert ids(replay_rejects(spark, scratch, c, a)) == [4, 5, 6]
    assert ids(stored_rejects(spark, scratch)) == sorted(INVALID)
    full = FlightWarehouse(r, c, a).loaded
    fact = stored_fact(spark, scratch)
    assert ids(fact) == LOADED_IDS
    assert fact.exceptAll(full.select(*fact.columns)).count() == 0
    assert ids(replay_rejects(spark, scratch, c, a)) == []
    assert ids(stored_fact(spark, scratch)) == LOADED_IDS
