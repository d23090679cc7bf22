"""URL filters: explicit rules, then the reputation of the host.

Rules name a host and a path prefix and hold for subdomains too.  Where none
fits, a host is judged by the share of bad pages among its labelled ones.  Few
hosts have many labels, so each host's share is drawn towards that of its
registered domain, the domain's towards that of its suffix, and the suffix's
towards that of all pages.  How strongly is estimated from the data: beta-
binomial priors are fitted to how much the shares differ at each level.  A host
is blocked if even the low end of its posterior share exceeds a limit.

Where domains are registered is told by a list of public suffixes.  Without one, a
rule covers the usual cases.  Addresses and single names have no domain above them.
"""

import re
import string
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.session import shared_dir
from adpulse.sources.tables import read_table

#: Below country codes, domains are usually registered under these labels.
COUNTRY_SUFFIX = re.compile(r"(?:ac|co|com|edu|go|gob|gouv|gov|govt|mil|ne|net|nom|or|org|sch)\.[a-z]{2}")
ADDRESS = re.compile(r"[\d.]+|\[.*\]", re.DOTALL)
#: The rules of this corpus: host and path prefix, and the verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
MOST_BAD_SHARE = 0.5
#: Standard deviations between the posterior mean and its low end.
BOUND_WIDTH = 1.645


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        name, _, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{prefix}")
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def registered_domain(host: str, suffixes: frozenset[str] = frozenset()) -> tuple[str, str]:
    """The registered domain of a host and the public suffix that it lies under.

    ``suffixes`` may have wildcards (``*.ck``) and exceptions from them
    (``!www.ck``).  The longest that fits wins; if none does, it is the last label.
    Addresses, single names and suffixes themselves stay whole and have no suffix.
    """
    name = re.sub(r":\d*$", "", host).rstrip(".")
    if ADDRESS.fullmatch(name):
        return name, ""
    labels = name.split(".")
    tails = [".".join(labels[at:]) for at in range(len(labels))] + [""]
    for at, tail in enumerate(tails[:-1]):
        if f"!{tail}" in suffixes:
            return tail, tails[at + 1]
        if tail in suffixes or f"*.{tails[at + 1]}" in suffixes or not tails[at + 1] or \
                not suffixes and COUNTRY_SUFFIX.fullmatch(tail):
            return (tails[at - 1], tail) if at else (tail, "")
    return name, ""


def with_domains(hosts: DataFrame, suffixes: Iterable[str] = ()) -> DataFrame:
    """Adds ``domain`` and ``suffix`` to rows with a ``host``."""
    known = frozenset(suffixes)

    @F.pandas_udf("domain string, suffix string")
    def split(names: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([registered_domain(n, known) for n in names], columns=["domain", "suffix"])

    return hosts.withColumn("split", split("host")).select(*hosts.columns, "split.domain", "split.suffix")


def _drawn(groups: DataFrame) -> DataFrame:
    """Adds ``strength`` and ``share`` to groups with ``n``, ``bad`` and ``prior``.

    The strength is in labelled pages: it is what the prior weighs.  It comes
    from the correlation of labels within groups, by moments over all groups.
    """
    rate = F.col("bad") / F.col("n")
    sums = groups.where("n > 0").agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("n") * F.pow(rate - F.col("prior"), 2)).alias("between"),
        F.sum(F.col("n") * rate * (1 - rate)).alias("within")).first()
    strength = 10.0
    if (sums["n"] or 0) > sums["groups"] > 1:
        between, within = sums["between"] / (sums["groups"] - 1), sums["within"] / (sums["n"] - sums["groups"])
        size = (sums["n"] - sums["squares"] / sums["n"]) / (sums["groups"] - 1)
        spread = between + (size - 1) * within
        alike = (between - within) / spread if spread > 0 else 0.0
        alike = min(max(alike, 0.001), 0.9)
        strength = (1 - alike) / alike
    share = (F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength)
    return groups.withColumn("strength", F.lit(strength)).withColumn("share", share)


def host_reputation(outcomes: DataFrame, suffixes: Iterable[str] = ()) -> DataFrame:
    """``host``, ``n``, ``bad_share`` and ``low_bad_share`` for every host.

    ``outcomes`` has a row per page: ``host`` and ``bad`` (boolean, null if the
    page has no label).  Hosts without labels get their domain's share.  Pages are counted
    once; all levels start from the stored counts per host.
    """
    shared_dir(outcomes.sparkSession)
    counts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"))
    hosts = with_domains(counts, suffixes).checkpoint()
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    total = suffixes.agg(*sums).first()
    overall = ((total["bad"] or 0) + 0.5) / ((total["n"] or 0) + 1)
    prior = lambda groups, key: _drawn(groups).select(key, F.col("share").alias("prior"))
    suffix_priors = prior(suffixes.withColumn("prior", F.lit(overall)), "suffix")
    domain_priors = prior(domains.join(suffix_priors, "suffix"), "domain")
    found = _drawn(hosts.join(domain_priors, "domain"))
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + F.col("strength") + 1))
    return found.select("host", "n", F.col("share").alias("bad_share"),
                        F.greatest(F.lit(0.0), F.col("share") - BOUND_WIDTH * spread).alias("low_bad_share"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, most_bad_share: float = MOST_BAD_SHARE,
               suffixes: Iterable[str] = ()) -> DataFrame:
    """The verdict on each row of ``pages`` (``page_id``, ``url``, and ``bad``:
    the page's labelled outcome or null).  ``suffixes`` are the public ones, if a
    list is at hand.

    Urls that are null or have no ``://`` have an empty host and path; they
    share one reputation.  Repeated rows each return a row.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    parts = pages.select("page_id", "bad", host.alias("host"), path.alias("path"))
    judged = parts.join(host_reputation(parts, suffixes), "host")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.element_at(F.create_map(*[F.lit(x) for item in rules.items() for x in item]), F.col("rule")) if rules else F.lit(None)
    by_host = F.when(F.col("low_bad_share") > most_bad_share, "block").otherwise("allow")
    return judged.withColumn("rule", rule).select("page_id", "host", "path", "rule",
                                                  F.coalesce(by_rule, by_host).alias("verdict"), "bad_share", "low_bad_share")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks every url of ``pages``.

    The number that ends a page's path names the document taken from it, whose
    ``labels`` tell whether the page was bad: of low quality or toxic.
    """
    labels = read_table(spark, data_dir, "labels").where("doc_id is not null").groupBy("doc_id") \
        .agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    number = F.regexp_extract(path_of(F.col("url")), r"/(\d+)(?:\.html|/)?$", 1).try_cast("long")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", number.alias("doc_id"))
    return judge_urls(pages.join(labels, "doc_id", "left"))
