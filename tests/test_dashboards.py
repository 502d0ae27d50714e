"""Stored dashboard charts: hand-written values, equality with the chart queries, and what they read."""

import os

import pytest

from golden import write_tables
from stardepot.plans import dashboards
from stardepot.plans.dashboards import CHARTS, publish_dashboards, refresh_dashboards
from stardepot.sources.tables import join_path, read_published

MEMBER = {
    "top_airlines_by_flights": lambda r: r.iata_code,
    "flights_per_month": lambda r: f"{r.year}-{r.month:02d}",
    "cancellations_by_month": lambda r: f"{r.year}-{r.month:02d}",
    "delay_by_day_of_week": lambda r: r.day_name,
    "distance_vs_arrival_delay": lambda r: f"{r.distance:g}",
    "kpi_cards": lambda r: "all",
}


def as_dict(charts):
    rows = charts.collect()
    found = {(r.chart, r.member, r.measure): r.value for r in rows}
    assert len(found) == len(rows)
    return found


def test_charts_of_the_golden_flights(spark, scratch):
    """Worked out by hand from the seven loaded flights."""
    warehouse = os.path.join(scratch, "warehouse")
    got = as_dict(publish_dashboards(spark, write_tables(spark, os.path.join(scratch, "src")), warehouse))
    cards = {"raw_flights": 16, "flights": 7, "avg_departure_delay": 7.5, "cancellation_rate": 2 / 7, "airlines": 2,
             "airports": 3, "airlines_listed": 3, "airports_listed": 3}
    assert {m: v for (chart, _, m), v in got.items() if chart == "kpi_cards"} == pytest.approx(cards)
    by_airline = {key[1]: v for key, v in got.items() if key[0] == "departure_delay_by_airline" and key[2] == "avg_departure_delay"}
    assert by_airline == {"AA": 1.0, "BB": 14.0}
    assert {key[1]: v for key, v in got.items() if key[0] == "flights_per_month"} == {"2015-01": 3, "2015-02": 2, "2015-04": 2}
    assert got["cancellation_rate_by_airline", "AA", "cancellation_rate"] == 0.25
    assert got["airport_map_departures", "CCC", "latitude"] is None and got["airport_map_departures", "CCC", "departures"] == 1
    assert got["distance_vs_arrival_delay", "500", "avg_arrival_delay"] is None
    assert got["distance_vs_arrival_delay", "200", "avg_arrival_delay"] == 0

    # Without the landed records the charts come out the same, and replace the earlier ones.
    again = refresh_dashboards(spark, warehouse, join_path(warehouse, "dashboards"))
    assert as_dict(again) == got
    assert read_published(spark, join_path(warehouse, "dashboards"), "charts").count() == len(got)


def test_charts_equal_the_chart_queries(spark, data_root):
    folder = f"{data_root}/odd"
    got = as_dict(publish_dashboards(spark, folder))
    want = {}
    for _, chart, _, measures in CHARTS:
        member = MEMBER.get(chart, lambda r: r.iata_code)
        for row in getattr(dashboards, chart)(spark, folder).collect():
            want |= {(chart, member(row), m): row[m] for m in measures}
    assert got.keys() == want.keys()
    assert {k for k, v in got.items() if v is None} == {k for k, v in want.items() if v is None}
    assert {k: v for k, v in got.items() if v is not None} == pytest.approx({k: v for k, v in want.items() if v is not None})
