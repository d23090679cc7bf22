"""Plan shape: scans read only the columns they need, filters reach the
Parquet scan, and no batch job runs Python row by row."""

import re

import pytest

from adpulse.plans import dictionary, profiles, reports


def test_location_report_reads_only_its_columns(spark, sf_dir):
    read = _scan_columns(reports.location_report(spark, sf_dir))
    assert read == {"provincename", "cityname", "requestmode", "processnode", "iseffective", "isbilling",
                    "isbid", "iswin", "adorderid", "winprice", "adpayment"}


_CAPTURE = {}


@pytest.fixture(autouse=True)
def _capture(capsys):
    _CAPTURE["sys"] = capsys
    yield


def _formatted(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    capsys = _CAPTURE["sys"]
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def _scan_columns(df) -> set:
    text = _formatted(df)
    cols = set()
    for schema in re.findall(r"ReadSchema: struct<(.*)>", text):
        depth, name, names = 0, "", []
        for ch in schema:
            if ch == "<":
                depth += 1
            elif ch == ">":
                depth -= 1
            if depth == 0 and ch == ",":
                names.append(name)
                name = ""
            else:
                name += ch
        names.append(name)
        cols |= {n.split(":")[0] for n in names if n}
    return cols


def test_profile_scan_prunes_and_pushes_the_id_filter(spark, sf_dir):
    df = profiles.user_tag_weights(spark, sf_dir)
    text = _formatted(df)
    assert "PushedFilters: [Or(" in text
    assert "title" not in _scan_columns(df) and "storeurl" not in _scan_columns(df)


def test_tagging_scans_the_log_twice(spark, sf_dir):
    text = _formatted(profiles.user_tag_weights(spark, sf_dir))
    assert len(re.findall(r"Scan parquet .*\n.*\n.*\nLocation: .*ad_events\.parquet", text)) == 2


def test_executed_reports_run_in_generated_code(spark, sf_dir):
    df = reports.location_report(spark, sf_dir)
    df.collect()
    text = _formatted(df)
    assert "isFinalPlan=true" in text
    assert len(set(re.findall(r"codegen id : (\d+)", text))) >= 2
