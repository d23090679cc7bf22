"""Command line for the delivery jobs (``python -m adpulse`` or
``spark-submit adpulse/__main__.py``).

    python -m adpulse ingest SRC DST
    python -m adpulse location-report EVENTS --jdbc-url URL [--table LocationRpt]
    python -m adpulse profiles EVENTS STOP_WORDS DT STORE --dictionary D --cache C
    python -m adpulse daily-profiles LOGS DICTIONARY STOP_WORDS ANSWERS DT CACHE STORE QUARANTINE
    python -m adpulse query reports.location_report DATA_DIR OUT

The session comes from the launcher (master, resources and
``spark.checkpoint.dir`` are its settings).  Dictionary, stop words and answers
are text files, or tables where the path ends in ``.parquet``.
"""

import argparse
import importlib
import sys

from pyspark.sql import SparkSession


def _function(path: str):
    """The function that ``package.module.function`` names."""
    module, _, name = path.rpartition(".")
    return getattr(importlib.import_module(module), name)


def _jdbc(args) -> dict:
    props = {}
    for key in ("user", "password", "driver"):
        value = getattr(args, "jdbc_" + key)
        if value:
            props[key] = value
    return props


def _add_jdbc(p, table):
    p.add_argument("--jdbc-url", required=True)
    p.add_argument("--table", default=table)
    p.add_argument("--jdbc-user")
    p.add_argument("--jdbc-password")
    p.add_argument("--jdbc-driver")
    p.add_argument("--table-headings", action="store_true",
                   help="write the measures under the relational tables' headings")


def parser() -> argparse.ArgumentParser:
    """The argument parser of the command line."""
    ap = argparse.ArgumentParser(prog="adpulse", description=__doc__.splitlines()[0])
    sub = ap.add_subparsers(dest="command", required=True)
    p = sub.add_parser("ingest", help="raw log text to the typed Parquet table")
    p.add_argument("src")
    p.add_argument("dst")
    for name, table in (("city-counts", "cityCnt"), ("location-report", "LocationRpt"),
                        ("network-report", "NetWork")):
        p = sub.add_parser(name, help="append the report to a relational table")
        p.add_argument("events")
        _add_jdbc(p, table)
    p = sub.add_parser("channel-report", help="insert the app-name funnel by position")
    p.add_argument("events")
    p.add_argument("dictionary")
    _add_jdbc(p, None)
    p = sub.add_parser("city-counts-json", help="partitioned JSON export of city counts")
    p.add_argument("events")
    p.add_argument("out")
    p = sub.add_parser("profiles", help="upsert every user's full profile for a date")
    p.add_argument("events")
    p.add_argument("stop_words")
    p.add_argument("dt")
    p.add_argument("store")
    p.add_argument("--dictionary", required=True)
    p.add_argument("--cache", required=True)
    p.add_argument("--tagger", action="append", default=[], metavar="MODULE.FUNCTION",
                   help="a further tagger: a function of the session that returns it; may be repeated")
    p = sub.add_parser("ad-slot-profiles", help="upsert ad-slot-only profiles for a date")
    p.add_argument("events")
    p.add_argument("dt")
    p.add_argument("store")
    p = sub.add_parser("publish-dictionary", help="upsert dictionary names into the name store")
    p.add_argument("dictionary")
    p.add_argument("store")
    p = sub.add_parser("refresh-area-cache", help="fill uncached cells from stored answers")
    p.add_argument("events")
    p.add_argument("cache")
    p.add_argument("responses")
    p = sub.add_parser("dictionary-rejects", help="set unusable dictionary lines aside in a table")
    p.add_argument("dictionary")
    p.add_argument("out")
    p = sub.add_parser("poi-counts", help="count points of interest per business area or type")
    p.add_argument("answers")
    p.add_argument("out")
    p.add_argument("--by", choices=("area", "type"), default="area")
    p = sub.add_parser("load", help="add new log lines to the event store by request day")
    for name in ("logs", "store", "quarantine"):
        p.add_argument(name)
    p = sub.add_parser("daily-profiles", help="one day's profile build from raw text")
    for name in ("logs", "dictionary", "stop_words", "answers", "dt", "cache", "store", "quarantine"):
        p.add_argument(name)
    p = sub.add_parser("query", help="run a plan function (module.function) over a table folder")
    p.add_argument("function", help="for example reports.location_report")
    p.add_argument("data_dir")
    p.add_argument("out", help="Parquet output folder")
    return ap


def main(argv=None) -> int:
    """Runs one command; returns the exit status."""
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName("adpulse-" + args.command).getOrCreate()
    from adpulse.operators.funnel import MEASURE_HEADINGS
    from adpulse.operators.taggers import TAGGERS
    from adpulse.plans import jobs
    from adpulse.plans.ingest import ingest_log
    from adpulse.sources.text import read_app_dictionary_lines, read_geocode_responses, read_lookup

    cmd = args.command
    if cmd == "ingest":
        ingest_log(spark, args.src, args.dst)
    elif cmd == "city-counts":
        jobs.run_city_counts(spark, args.events, args.jdbc_url, args.table, _jdbc(args))
    elif cmd == "location-report":
        jobs.run_location_report(spark, args.events, args.jdbc_url, args.table, _jdbc(args),
                                 MEASURE_HEADINGS if args.table_headings else None)
    elif cmd == "network-report":
        jobs.run_network_report(spark, args.events, args.jdbc_url, args.table, _jdbc(args),
                                MEASURE_HEADINGS if args.table_headings else None)
    elif cmd == "channel-report":
        jobs.run_channel_report(spark, args.events, args.dictionary, args.jdbc_url, args.table, _jdbc(args))
    elif cmd == "city-counts-json":
        jobs.export_city_counts_json(spark, spark.read.parquet(args.events), args.out)
    elif cmd == "profiles":
        added = [_function(name)(spark) for name in args.tagger]
        jobs.run_user_profiles(spark, args.events, args.stop_words, args.dt, args.store, args.dictionary, args.cache,
                               taggers=(*TAGGERS, *added))
    elif cmd == "ad-slot-profiles":
        jobs.run_ad_slot_profiles(spark, args.events, args.dt, args.store)
    elif cmd == "publish-dictionary":
        jobs.run_publish_app_dictionary(spark, read_lookup(spark, args.dictionary, read_app_dictionary_lines), args.store)
    elif cmd == "dictionary-rejects":
        jobs.run_dictionary_rejects(spark, read_lookup(spark, args.dictionary, read_app_dictionary_lines), args.out)
    elif cmd == "poi-counts":
        jobs.run_poi_counts(spark, args.answers, args.out, args.by)
    elif cmd == "load":
        jobs.run_log_load(spark, args.logs, args.store, args.quarantine).show(truncate=False)
    elif cmd == "daily-profiles":
        jobs.run_daily_profiles(spark, args.logs, args.dictionary, args.stop_words, args.answers, args.dt,
                                args.cache, args.store, args.quarantine)
    elif cmd == "refresh-area-cache":
        jobs.run_refresh_area_cache(spark, args.events, args.cache,
                                    jobs.located_answers(read_lookup(spark, args.responses, read_geocode_responses)))
    elif cmd == "query":
        _function("adpulse.plans." + args.function)(spark, args.data_dir).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
