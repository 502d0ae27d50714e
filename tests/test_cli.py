"""The command line runs the three jobs end to end: stage, build, export."""

import os

from golden import frames
from stardepot.__main__ import main
from stardepot.plans.staging import AIRLINE_HEADERS, AIRPORT_HEADERS, FLIGHT_HEADERS, header_names
from stardepot.sources.csv import read_typed_csv, write_csv
from stardepot.plans.export import EXTRACT_SCHEMA


def test_stage_build_export(spark, scratch):
    records, carriers, airfields = frames(spark)
    inputs = [os.path.join(scratch, n) for n in ("airlines", "airports", "flights")]
    write_csv(carriers, inputs[0], header_names(AIRLINE_HEADERS))
    write_csv(airfields, inputs[1], header_names(AIRPORT_HEADERS))
    write_csv(records, inputs[2], header_names(FLIGHT_HEADERS))
    staging, dw, out = (os.path.join(scratch, n) for n in ("staging", "dw", "extract"))
    assert main(["stage", "--airlines", inputs[0], "--airports", inputs[1], "--flights", inputs[2], "--staging", staging]) == 0
    assert main(["build", "--staging", staging, "--warehouse", dw]) == 0
    assert main(["export", "--warehouse", dw, "--out", out, "--rows", "4"]) == 0
    rows = read_typed_csv(spark, out, EXTRACT_SCHEMA).orderBy("flight_id").collect()
    assert [r.flight_id for r in rows] == [1, 2, 3, 4]
    assert rows[1].origin_airport == 'South "Hub" Field ' and rows[1].airline_name == "Beta Air, Inc."


def test_query_command(spark, scratch):
    from golden import write_tables

    landed = write_tables(spark, os.path.join(scratch, "landed"))
    assert main(["query", "kpi_cards", "--landed", landed]) == 0
