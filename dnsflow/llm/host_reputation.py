"""Filter URLs by rules and by the reputation of their hosts.

A host's share of bad pages is estimated from labelled pages.  Few hosts have
many labels, so each estimate leans on a beta prior centred on its registered
domain's, that on its suffix's, and that on the share of all pages.  How much
it leans is estimated from the labels too: the more alike siblings are, the
stronger their prior.  A host is blocked only if its share of bad pages is
high with confidence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsflow.llm.tables import saved

MAX_BAD_SHARE = 0.5
DEVIATIONS = 1.645
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or ``block`` for a host with its subdomains, from a path on: ``example.com/en/``."""

    verdict: str
    prefix: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null and for text that is no URL."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of ``prefix`` and ``verdict``; else null.

    ``rules`` is a short hand-kept list; it becomes one expression.
    """
    fitting = F.lit(None).cast("struct<prefix: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.prefix), r.prefix)):
        domain, _, rest = rule.prefix.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(f"/{rest}"))
        fitting = F.when(fits, F.struct(F.lit(rule.prefix).alias("prefix"), F.lit(rule.verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def _levels(hosts: DataFrame, long_suffixes: tuple[str, ...]) -> DataFrame:
    """Add each host's registered domain and suffix."""
    labels = 2
    if long_suffixes:
        labels = F.when(F.substring_index("host", ".", -2).isin(*long_suffixes), 3).otherwise(2)
        domain = F.when(labels == 3, F.substring_index("host", ".", -3)).otherwise(F.substring_index("host", ".", -2))
    else:
        domain = F.substring_index("host", ".", -labels)
    return hosts.withColumn("domain", domain).withColumn("suffix", F.expr("substring(domain, instr(domain, '.') + 1)"))


def _shrunk(units: DataFrame, parents: DataFrame | None, parent: str | None, mean: float) -> DataFrame:
    """Posterior of each unit's bad share, from its parent's mean.

    The prior's strength comes from how far units stray from their parents
    beyond what their number of labels explains.
    """
    if parents is None:
        units = units.withColumn("center", F.lit(mean))
    else:
        units = units.join(parents.select(parent, F.col("mean").alias("center")), parent)
    noise = F.col("center") * (1 - F.col("center"))
    stray = F.pow(F.col("n_bad") / F.col("n") - F.col("center"), 2) * F.col("n") / noise
    labelled = units.where("n > 0").agg(F.sum(stray - 1).alias("excess"), F.sum(F.col("n") - 1).alias("pairs")).first()
    alike = (labelled.excess or 0) / labelled.pairs if labelled.pairs else 0.0
    strength = 1 / min(max(alike, 1e-3), 0.5) - 1
    bad = F.col("n_bad") + strength * F.col("center")
    total = F.col("n") + strength
    posterior = bad / total
    return units.withColumns({"mean": posterior, "deviation": F.sqrt(posterior * (1 - posterior) / (total + 1))}).drop("center")


def host_reputations(pages: DataFrame, long_suffixes: tuple[str, ...] = ()) -> DataFrame:
    """Per ``host``: labelled pages ``n``, bad ones ``n_bad``, and the posterior
    ``mean`` and ``deviation`` of its share of bad pages.

    ``pages`` has ``host`` and ``bad``, which is null for pages without a label.
    """
    hosts = pages.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("n_bad"))
    hosts = saved(_levels(hosts, long_suffixes), "host_labels")
    sums = [F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad")]
    n, n_bad = hosts.agg(*sums).first()
    mean = ((n_bad or 0) + 0.5) / ((n or 0) + 1)
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*sums), None, None, mean)
    domains = _shrunk(hosts.groupBy("domain", "suffix").agg(*sums), suffixes, "suffix", mean)
    return _shrunk(hosts, domains, "domain", mean).select("host", "n", "n_bad", "mean", "deviation")


def judge_urls(pages: DataFrame, rules: list[UrlRule], long_suffixes: tuple[str, ...] = (),
               max_bad_share: float = MAX_BAD_SHARE, deviations: float = DEVIATIONS) -> DataFrame:
    """Per row of ``pages`` (``page_id``, ``url``, ``bad``): ``host``, ``path``, the
    ``rule`` that fits or null, the ``verdict``, and the host's ``bad_share``.

    A rule decides where one fits.  Other pages are blocked if the host's share
    of bad pages is over ``max_bad_share`` even at its lower bound, which is
    ``deviations`` standard deviations below the mean.  Null URLs and text that
    is no URL share the empty host.  Repeated rows come back as often as they came.
    """
    host, path = host_of(F.col("url").cast("string")), path_of(F.col("url").cast("string"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), F.col("bad").cast("boolean").alias("bad"))
    known = host_reputations(rows, long_suffixes)
    block = F.col("mean") - deviations * F.col("deviation") > max_bad_share
    fit = rule_for(F.col("host"), F.col("path"), rules)
    return rows.join(known, "host", "left").withColumn("fit", fit).select(
        "page_id", "host", "path", F.col("fit.prefix").alias("rule"),
        F.coalesce("fit.verdict", F.when(block, "block").otherwise("allow")).alias("verdict"),
        F.col("mean").alias("bad_share"))
