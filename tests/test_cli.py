import os

from adpulse.__main__ import main
from adpulse.plans import reports
from tests.oracle import assert_same, duck


def test_query_command_writes_the_report(spark, sf_dir, scratch):
    out = os.path.join(scratch, "loc")
    assert main(["query", "reports.location_report", sf_dir, out]) == 0
    assert_same(spark.read.parquet(out), duck(sf_dir), reports.LOCATION_REPORT_SQL)


def test_jdbc_command_appends(spark, sf_dir):
    url = "jdbc:derby:memory:cli;create=true"
    main(["city-counts", f"{sf_dir}/ad_events.parquet", "--jdbc-url", url,
          "--jdbc-driver", "org.apache.derby.jdbc.EmbeddedDriver"])
    stored = spark.read.jdbc(url, "cityCnt", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert_same(stored.select("provincename", "cityname", "ct"), duck(sf_dir), reports.CITY_EVENT_COUNTS_SQL)


def test_profile_command_creates_store(spark, sf_dir, scratch):
    store = os.path.join(scratch, "store")
    main(["ad-slot-profiles", f"{sf_dir}/ad_events.parquet", "2026-11-03", store])
    assert spark.read.parquet(store).count() > 0


def test_commands_read_text_files(spark, scratch):
    # A made-up answer file and dictionary.
    answers, dictionary = os.path.join(scratch, "answers.json"), os.path.join(scratch, "apps.txt")
    with open(answers, "w") as out:
        out.write('{"status": "1", "regeocode": {"pois": [{"businessarea": "North", "type": "shop;food"}]}}\n{broken\n')
    with open(dictionary, "w") as out:
        out.write("0\tPlayer\t2\t3\t7\nbad line\n")
    read = lambda name: sorted(tuple(r) for r in spark.read.parquet(os.path.join(scratch, name)).collect())
    main(["poi-counts", answers, os.path.join(scratch, "areas")])
    main(["poi-counts", answers, os.path.join(scratch, "types"), "--by", "type"])
    main(["dictionary-rejects", dictionary, os.path.join(scratch, "rejects")])
    assert read("areas") == [("North", 1)]
    assert read("types") == [("food", 1), ("shop", 1)]
    assert read("rejects") == [(2, "bad line", 1)]
