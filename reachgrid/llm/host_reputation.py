"""Host reputation for filtering pages by URL.

Labelled outcomes of pages (good or bad) are counted per host, registered domain
and public suffix. Each level's beta prior is centred on the level above it: a host
with few outcomes is judged by its domain, a domain by its suffix, a suffix by the
whole corpus. How strongly a level is pulled to the one above is estimated from how
much the groups of that level really differ (method of moments), not chosen. A page
is blocked when the upper bound of its host's good share lies below a limit, so
hosts about which little is known stay allowed. All DataFrame operations.

Defined results: a null URL, or one without ``://``, has an empty host and path;
the empty host is a host like any other. Without any labelled outcome all pages are
allowed. Repeated pages count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachgrid.llm.scratch import Scratch

#: Country-code suffixes under which names are registered one level deeper.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
#: (host, path, verdict): the longest rule that fits a URL decides it.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    return _lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def with_rule(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add ``rule`` (host and path of the longest fitting rule, or null) and ``ruling`` (its verdict)."""
    found = F.lit(None).cast("struct<rule:string,ruling:string>")
    for host, path, verdict in sorted(rules, key=lambda r: (len(r[0]) + len(r[1]), r)):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("ruling"))).otherwise(found)
    return pages.withColumn("found", found).withColumns({"rule": F.col("found.rule"), "ruling": F.col("found.ruling")}).drop("found")


def _levels(host: Column) -> dict[str, Column]:
    """Registered domain and public suffix of a host."""
    part = F.split(host, r"\.")
    deep = (F.length(F.element_at(part, -1)) == 2) & (F.size(part) > 2) & F.try_element_at(part, F.lit(-2)).isin(*SECOND_LEVEL)
    return {"domain": F.when(deep, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2)),
            "suffix": F.when(deep, F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1))}


def _strength(groups: DataFrame) -> float:
    """Outcomes that the prior of a level is worth, from how groups (n, good) differ from their means m.

    The variance beyond that of independent outcomes estimates 1 / (strength + 1),
    the correlation of two outcomes of one group.
    """
    n, good, m = F.col("n"), F.col("good"), F.col("m")
    excess, room = groups.where("n > 1").agg(F.sum((good - n * m) ** 2 - n * m * (1 - m)), F.sum(n * (n - 1) * m * (1 - m))).first()
    alike = min(max(excess / room, 0.001), 0.9) if room else 0.5
    return 1 / alike - 1


def host_reputation(spark: SparkSession, outcomes: DataFrame, bound: float = 1.645) -> DataFrame:
    """Reputation of every host in ``outcomes`` (host, good: boolean or null where unlabelled).

    Returns host, domain, suffix, labelled, good_share (posterior mean), lower and
    upper (posterior bounds, ``bound`` standard deviations away).
    """
    hosts = outcomes.groupBy("host").agg(F.count("good").alias("host_n"), F.count_if("good").alias("host_good"))
    hosts = Scratch(spark).table(hosts.withColumns(_levels(F.col("host"))), "hosts")
    n, good = hosts.agg(F.sum("host_n"), F.sum("host_good")).first()
    above, mean = hosts, F.lit(((good or 0) + 1) / ((n or 0) + 2))
    for level in ("suffix", "domain", "host"):
        if level != "host":
            sums = hosts.groupBy(level).agg(F.sum("host_n").alias(f"{level}_n"), F.sum("host_good").alias(f"{level}_good"))
            above = above.join(sums, level)
        above = above.withColumn("above", mean)
        strength = _strength(above.groupBy(level).agg(*[F.first(c).alias(a) for c, a in ((f"{level}_n", "n"), (f"{level}_good", "good"), ("above", "m"))]))
        above = above.withColumn(f"{level}_mean", (F.col(f"{level}_good") + strength * F.col("above")) / (F.col(f"{level}_n") + strength))
        mean = F.col(f"{level}_mean")
    share = F.col("host_mean")
    spread = F.sqrt(share * (1 - share) / (F.col("host_n") + strength + 1))
    return above.select("host", "domain", "suffix", F.col("host_n").alias("labelled"), share.alias("good_share"),
                        F.greatest(share - bound * spread, F.lit(0.0)).alias("lower"),
                        F.least(share + bound * spread, F.lit(1.0)).alias("upper"))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, id_col: str = "page_id",
               url_col: str = "url", limit: float = 0.5) -> DataFrame:
    """Verdict on every page: its rule's, else its host's reputation.

    Pages that a rule decides are the labelled outcomes from which hosts get
    their reputation. Returns page_id, host, path, rule, verdict, good_share and
    upper (of the host).
    """
    host, path = url_parts(F.col(url_col))
    judged = with_rule(pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path")), rules)
    hosts = host_reputation(spark, judged.select("host", (F.col("ruling") == "allow").alias("good")))
    by_host = F.when(F.col("upper") < limit, "block").otherwise("allow")
    return judged.join(hosts.select("host", "good_share", "upper"), "host").select(
        "page_id", "host", "path", "rule", F.coalesce("ruling", by_host).alias("verdict"), "good_share", "upper")
