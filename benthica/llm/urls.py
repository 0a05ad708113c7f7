"""URL filter: listed rules first, then the reputation of the host.

A host's reputation is the share of its pages that turned out good. Few pages
say little, so the share is shrunk by empirical Bayes: outcomes are binomial, and
the shares of the hosts of a registered domain follow a beta distribution around
the domain's own share, those of a suffix's domains around the suffix's, and
those of all suffixes around the overall share. How closely they follow is
estimated from the outcomes, by the moments of each level. A host is blocked
when even the upper bound of its share lies below ``least_good``.

A null URL, or one without ``://``, has an empty host and path, and the empty
host has a reputation like any other. Outcomes may be missing for any page;
without any, every page that no rule blocks is allowed. Repeated rows count as
often as they occur. An empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benthica.llm.tables import join_counted, written

# Suffixes of two labels under which domains are registered; others have one label.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn",
                      "com.mx", "com.tr", "com.tw", "gov.uk", "org.au", "org.uk")
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def split_url(url: Column) -> tuple[Column, Column]:
    """The host of ``url``, A-Z lower-cased, and its path."""
    parts = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(parts[0], _CAPITALS, _SMALL), F.lit("")), F.coalesce(parts[1], F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest of ``rules`` that fits, as (name, verdict), or null."""
    found = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.host)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias("verdict"))) \
            .otherwise(found)
    return found


def domain_and_suffix(host: Column) -> tuple[Column, Column]:
    """The registered domain of ``host`` and the suffix it is registered under; ports don't count."""
    name = F.regexp_replace(host, ":[0-9]*$", "")
    labels = F.when(F.substring_index(name, ".", -2).isin(*TWO_LABEL_SUFFIXES), 2).otherwise(1)
    last = [F.substring_index(name, ".", -n) for n in (1, 2, 3)]
    return F.when(labels == 2, last[2]).otherwise(last[1]), F.when(labels == 2, last[1]).otherwise(last[0])


def _with_prior(groups: DataFrame, parents: DataFrame, parent: str) -> DataFrame:
    """``groups`` (good, n, groups below) with ``share``: their own outcomes drawn towards those of their ``parent``.

    ``strength``, how many outcomes the parent's share is worth, follows from how
    far the groups of one parent lie apart beyond chance.
    """
    own = groups.where("n > 0").groupBy(parent).agg(
        F.count("*").alias("g"), F.sum("n").alias("all"), F.sum("good").alias("hits"),
        F.sum(F.col("good") * F.col("good") / F.col("n")).alias("squares"), F.sum(F.col("n") * F.col("n")).alias("sizes"))
    chance = F.expr("hits / all * (1 - hits / all)")
    spread = own.agg(F.sum(F.col("squares") - F.expr("hits * hits / all") - chance * (F.col("g") - 1)).alias("between"),
                     F.sum(chance * (F.expr("all - sizes / all") - (F.col("g") - 1))).alias("within")).first()
    alike = (spread["between"] or 0.0) / spread["within"] if spread["within"] else 0.0
    alike = min(max(alike, 0.001), 0.5)  # worth 999 outcomes at most and one at least
    strength = (1 - alike) / alike
    known = join_counted(groups, parents.select(parent, F.col("share").alias("prior"), F.col("below").alias("rows")), parent, "rows")
    return known.withColumn("strength", F.lit(strength)) \
        .withColumn("share", (F.col("good") + strength * F.col("prior")) / (F.col("n") + strength))


def host_reputations(outcomes: DataFrame, deviations: float = 2.0) -> DataFrame:
    """(host, pages, n, good, share, upper) for each host of ``outcomes`` (host, good); a null ``good`` is an open outcome.

    ``share`` is the posterior mean of the share of good pages, ``upper`` lies
    ``deviations`` standard deviations above it.
    """
    domain, suffix = domain_and_suffix(F.col("host"))
    hosts = written(outcomes.groupBy("host").agg(
        F.count("*").alias("pages"), F.count("good").alias("n"), F.count_if("good").alias("good"))
        .withColumns({"domain": domain, "suffix": suffix}), "hosts")
    sums = [F.sum("n").alias("n"), F.sum("good").alias("good"), F.count("*").alias("below")]
    domains = written(hosts.groupBy("domain", "suffix").agg(*sums), "domains")
    suffixes = written(domains.groupBy("suffix").agg(*sums).withColumn("top", F.lit("all")), "suffixes")
    overall = suffixes.groupBy("top").agg(*sums).withColumn("share", F.coalesce(F.try_divide("good", "n"), F.lit(0.5)))

    suffixes = _with_prior(suffixes, overall, "top")
    domains = _with_prior(domains, suffixes, "suffix")
    found = _with_prior(hosts, domains, "domain")
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + F.col("strength") + 1))
    return found.select("host", "pages", "n", "good", "share", (F.col("share") + deviations * deviation).alias("upper"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], least_good: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each of ``pages`` (page_id, url).

    ``outcomes`` (page_id, good) tells of some pages whether they were worth
    keeping; if a page has several, it was good only if all say so. ``verdict``
    is ``allow`` or ``block``.
    """
    host, path = split_url(F.col("url"))
    known = outcomes.groupBy("page_id").agg(F.min("good").alias("good"))
    split = written(pages.select("page_id", host.alias("host"), path.alias("path")).join(known, "page_id", "left"), "urls")
    hosts = written(host_reputations(split), "reputations")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    judged = F.when(F.col("upper") < least_good, "block").otherwise("allow")
    return join_counted(split, hosts.select("host", "upper", "pages"), "host", "pages").withColumn("_rule", rule) \
        .select("page_id", "host", "path", F.col("_rule.name").alias("rule"), F.coalesce("_rule.verdict", judged).alias("verdict"))
