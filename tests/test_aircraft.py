"""Turnarounds and knock-on delays on legs made up for the test, chains over months included."""

import datetime as dt

from golden import write_tables
from stardepot.plans.aircraft import connection_outcomes, delay_sources, turnaround_times
from stardepot.plans.analyses import aircraft_daily_rotations

SCHEMA = (
    "leg_id long, aircraft_id long, airline_code string, origin_airport string, destination_airport string, landed_airport string,"
    " scheduled_departure_at timestamp, scheduled_arrival_at timestamp, departed_at timestamp, arrived_at timestamp"
)


def leg(number, aircraft, origin, landed, start, late=0, minutes=60, late_in=None, arrived=True):
    """A leg of an hour that leaves ``late`` minutes after ``start`` and lands ``late_in`` minutes late."""
    planned = dt.datetime.fromisoformat(start)
    after = lambda m: planned + dt.timedelta(minutes=m)
    return (number, aircraft, "AA", origin, landed, landed, planned, after(minutes), after(late),
            after(minutes + (late if late_in is None else late_in)) if arrived else None)


def by_airport(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_turnarounds_span_nights_and_months(spark):
    legs = [
        leg(1, 7, "AAA", "BBB", "2024-01-31 22:00"),
        leg(2, 7, "BBB", "CCC", "2024-02-01 06:00"),  # after a night of 7 hours, in another month
        leg(2, 7, "BBB", "CCC", "2024-02-01 06:00"),  # repeated row
        leg(3, 7, "DDD", "BBB", "2024-02-01 09:00"),  # the aircraft was moved in between
        leg(4, 7, "BBB", "AAA", "2024-02-01 10:30"),
        leg(5, 8, "AAA", "BBB", "2024-02-01 10:30", arrived=False),
        leg(6, 8, "BBB", "AAA", "2024-02-01 12:30"),
        leg(7, None, "BBB", "AAA", "2024-02-01 13:00"),
        leg(8, 9, "AAA", "BBB", "2024-02-01 10:00", minutes=60),
        leg(9, 9, "BBB", "AAA", "2024-02-01 10:50"),  # leaves before the last one landed
    ]
    assert by_airport(turnaround_times(spark.createDataFrame(legs, SCHEMA))) == {"BBB": (2, 225.0, 225.0)}


def test_a_delay_is_traced_through_several_days(spark):
    legs = [
        leg(1, 7, "AAA", "BBB", "2024-01-31 20:00", late=40),
        leg(2, 7, "BBB", "CCC", "2024-01-31 22:00", late=30),
        leg(3, 7, "CCC", "AAA", "2024-02-01 08:00", late=20),
        leg(4, 7, "AAA", "BBB", "2024-02-01 10:00", late=14),  # not late, which ends the chain
        leg(5, 7, "BBB", "AAA", "2024-02-01 12:00", late=50, late_in=10),  # made up for in the air
        leg(6, 7, "AAA", "CCC", "2024-02-01 14:00", late=15),
        leg(7, 8, "AAA", "BBB", "2024-02-01 10:00", late=60, arrived=False),
        leg(8, 8, "BBB", "AAA", "2024-02-01 12:00", late=60),
    ]
    assert by_airport(delay_sources(spark.createDataFrame(legs, SCHEMA))) == {"AAA": (3, 2, 50.0), "BBB": (2, 0, 0.0)}


def test_connections_have_one_outcome_each(spark):
    onward = [
        leg(10, 1, "BBB", "CCC", "2024-02-01 12:00"),  # 60 minutes after the planned arrival at 11:00
        leg(11, 2, "BBB", "CCC", "2024-02-01 11:44"),  # too soon to be planned
        leg(12, 3, "BBB", "AAA", "2024-02-01 12:00"),  # back again
        leg(13, 4, "BBB", "DDD", "2024-02-01 14:00"),  # the last one that counts
    ]
    arrivals = {
        "made": leg(1, 9, "AAA", "BBB", "2024-02-01 10:00", late=30),
        "missed": leg(1, 9, "AAA", "BBB", "2024-02-01 10:00", late=151),
        "unclear": leg(1, 9, "AAA", "BBB", "2024-02-01 10:00", arrived=False),
        "broken": (*leg(1, 9, "AAA", "BBB", "2024-02-01 10:00")[:5], "EEE", *leg(1, 9, "AAA", "BBB", "2024-02-01 10:00")[6:]),
    }
    for outcome, first in arrivals.items():
        row = connection_outcomes(spark.createDataFrame([first, first, *onward], SCHEMA)).first()
        assert (row["airport"], row["connections"], row[outcome]) == ("BBB", 2, 2), outcome
    # Legs of the same aircraft are no connection.
    same = [leg(1, 4, "AAA", "BBB", "2024-02-01 10:00"), onward[3]]
    assert connection_outcomes(spark.createDataFrame(same, SCHEMA)).count() == 0


def test_rotations_count_each_leg_once_without_copying_rows(spark, scratch, capsys):
    rotations = aircraft_daily_rotations(spark, write_tables(spark, scratch))
    found = {str(r.flight_date): (r.legs, r.airports, r.first_departure, r.carriers) for r in rotations.collect()}
    assert found == {"2015-01-01": (1, 2, 900, 1), "2015-01-03": (2, 2, 900, 2), "2015-04-05": (2, 3, 900, 2)}
    rotations.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Expand" not in plan and "Generate" not in plan
