import os

import pytest

from adpulse.plans import jobs, loads
from adpulse.schema import LOG_COLUMNS
from tests.oracle import assert_same, duck, rows_of

CASES = [(loads.incremental_log_load, loads.INCREMENTAL_LOG_LOAD_SQL), (jobs.daily_profile_run, jobs.DAILY_PROFILE_RUN_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_matches_sql(spark, data_root, folder, query, sql):
    d = f"{data_root}/{folder}"
    assert_same(query(spark, d), duck(d), sql)


def _line(**values):
    return ",".join(str(values.get(name, "")) for name, _ in LOG_COLUMNS)


def test_lines_load_once_however_they_arrive(spark, scratch):
    schema = "file_name string, line_no bigint, line string"
    day1, day2 = _line(requestdate="2026-11-01 10:00:00"), _line(requestdate="2026-11-02 10:00:00")
    runs = [
        [("f", 1, day1), ("f", 2, "short"), ("f", 1, day1)],
        [("f", 1, day1), ("f", 2, "short"), ("f", 3, day2), ("g", 1, _line(requestdate="?"))],
        [("g", 1, _line(requestdate="?")), ("g", 2, day1)],
        [],
    ]
    store, rejects = os.path.join(scratch, "events"), os.path.join(scratch, "rejects")
    for rows in runs + runs:
        loads.load_log_lines(spark, spark.createDataFrame(rows, schema), store, rejects)
    assert rows_of(loads.load_report(spark, store, rejects)) == [("f", 3, 2, 1), ("g", 2, 2, 0)]
    stored = loads.read_event_store(spark, store)
    assert rows_of(stored.select("request_day", "file_name", "line_no")) == [
        ("2026-11-01", "f", 1), ("2026-11-01", "g", 2), ("2026-11-02", "f", 3), (None, "g", 1)]
    assert "request_day=2026-11-02" in os.listdir(store)
