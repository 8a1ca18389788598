"""Whole-value JSON messages and the row order of per-run report files."""

from __future__ import annotations

import csv
import random

from zonewatch.operators.wire import with_parsed_value
from zonewatch.sources.sinks import write_report_csv


def test_text_behind_a_json_value_makes_the_message_invalid(spark):
    # Made-up messages: whole objects first, then damaged ones.
    good = ['{"id":"x"}', ' {"id":"x"} ', '{"id":"x","id":"y"}']
    bad = ['{"id":"x"} xyz', '{"id":"x"}}', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "[1]", '{"id":', None]
    rows = with_parsed_value(spark.createDataFrame([(m,) for m in good + bad], "msg_value string")).collect()
    assert {r["msg_value"]: r["_is_object"] for r in rows} == dict.fromkeys(good, True) | dict.fromkeys(bad, False)


def test_report_files_are_ordered_when_the_input_is_not(spark, tmp_path):
    rows = [(run, at) for run in ("a", "b", "c") for at in range(200)]
    random.Random(4).shuffle(rows)
    write_report_csv(spark.createDataFrame(rows, "run string, at int"), f"{tmp_path}/r", per_run="run", order_by=["at"])
    for run in ("a", "b", "c"):
        files = list(tmp_path.glob(f"r/run={run}/*.csv"))
        assert len(files) == 1
        with files[0].open() as lines:
            assert [int(r["at"]) for r in csv.DictReader(lines)] == list(range(200))
