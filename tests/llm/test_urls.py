"""URL rules and host reputation."""

import pytest

from adpulse.llm import urls

ROWS = [  # url, host, path, rule, verdict by rule
    ("https://A.Example.NET/en/5?x#y", "a.example.net", "/en/5", "example.net/en/", "allow"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://x.net", "x.net", "", None, None),
    ("http://x.net?q=/en/", "x.net", "", None, None),
    ("http://notexample.com/de/", "notexample.com", "/de/", None, None),
    ("x://b.example.com/de/://z.net/", "b.example.com", "/de/://z.net/", "example.com/de/", "block"),
    ("http://example.org/fr/1", "example.org", "/fr/1", "org/fr/", "allow"),
    ("a\nb://H\n/p\n#", "h\n", "/p\n", None, None),
    ("no-scheme.net/", "", "", None, None), ("", "", "", None, None), (None, "", "", None, None),
]


def test_rules(spark):
    pages = spark.createDataFrame([(i, r[0], None, "x") for i, r in enumerate([*ROWS, ROWS[0]])],
                                  "page_id long, url string, bad boolean, host string")
    got = sorted(urls.judge_urls(pages).collect())
    assert len(got) == len(ROWS) + 1
    for row, (_, host, path, rule, verdict) in zip(got, ROWS):
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict or "allow")
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_domains(spark):
    hosts = {"a.b.example.co.uk": ("example.co.uk", "co.uk"), "a.shop.co.il": ("shop.co.il", "co.il"), "b.co.il": ("b.co.il", "co.il"),
             "example.com:80": ("example.com", "com"), "a.example.com.": ("example.com", "com"), "com": ("com", ""),
             "localhost": ("localhost", ""), "": ("", ""), "10.0.0.1:8080": ("10.0.0.1", ""), "[2001:db8::1]": ("[2001:db8::1]", ""),
             "h\n": ("h\n", ""), "..": ("", "")}
    table = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert {r.host: (r.domain, r.suffix) for r in urls.with_domains(table).collect()} == hosts


def test_a_list_of_suffixes():
    known = frozenset({"com", "blogs.com", "*.ck", "!www.ck"})
    for host, domain in {"a.b.blogs.com": "b.blogs.com", "x.a.com": "a.com", "a.b.c.ck": "b.c.ck", "a.www.ck": "www.ck",
                         "c.ck": "c.ck", "a.b.net": "b.net", "a.b.co.uk": "co.uk"}.items():
        assert urls.registered_domain(host, known)[0] == domain, host


@pytest.fixture(scope="module")
def reputation(spark):
    rows = []
    for i in range(40):  # good domains with hosts of ten pages
        rows += [(f"www.good{i}.com", k == 0) for k in range(10)]
    rows += [("spam.bad.com", True)] * 60 + [("www.bad.com", True)] * 60 + [("new.bad.com", None)]
    rows += [("once.good1.com", True), ("new.good1.com", None), ("unheard.org", None)]
    table = spark.createDataFrame(rows, "host string, bad boolean")
    return {r.host: r for r in urls.host_reputation(table).collect()}


def test_shares_are_drawn_towards_the_domain(reputation):
    assert reputation["spam.bad.com"].low_bad_share > 0.8
    assert reputation["new.bad.com"].bad_share > 0.7 > 0.3 > reputation["new.good1.com"].bad_share
    assert reputation["once.good1.com"].low_bad_share < 0.5
    assert reputation["unheard.org"].n == 0
    assert all(0 <= r.low_bad_share <= r.bad_share <= 1 for r in reputation.values())
