"""Judge web pages by URL rules and, where no rule fits, by the reputation of their host.

Reputation is empirical Bayes: a host's share of blocked pages is shrunk towards that of its
registered domain, the domain's towards its suffix's, and the suffix's towards all pages'. How
strongly each level pulls is estimated from how much hosts, domains and suffixes differ from
what stands above them (the beta-binomial's moments). A page is blocked if even the lower bound
of its host's share is above the limit, so few or mixed outcomes leave a host alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.session import fresh_dir

# Public suffixes of two parts; others have one.
TWO_PART_SUFFIXES = (
    "ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "edu.au", "net.au", "org.au", "co.nz", "org.nz", "co.jp", "ac.jp",
    "or.jp", "ne.jp", "co.kr", "or.kr", "com.cn", "edu.cn", "gov.cn", "org.cn", "com.tw", "com.hk", "com.sg", "com.br",
    "org.br", "com.mx", "com.ar", "co.in", "ac.in", "co.za", "com.tr", "co.il", "com.ua")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule (``host/path``) whose host is this one or above it and whose path begins this one."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_levels(host: Column) -> dict[str, Column]:
    """Registered domain and public suffix of a host; an address or a single name is its own domain."""
    name = F.regexp_replace(host, r"^.*@|:[0-9]*$|\.(?=$|:)", "")
    parts = F.split(name, r"\.")
    last_two = F.substring_index(name, ".", -2)
    long = last_two.isin(*TWO_PART_SUFFIXES)
    alone = (F.size(parts) < 2) | name.rlike(r"^[0-9.]+$|^\[")
    return {"domain": F.when(alone, name).otherwise(F.when(long, F.substring_index(name, ".", -3)).otherwise(last_two)),
            "suffix": F.when(alone, F.lit("")).otherwise(F.when(long, last_two).otherwise(F.substring_index(name, ".", -1)))}


def _shrunk(counts: DataFrame) -> DataFrame:
    """Adds ``mean`` and ``variance`` of the posterior share of ``blocked`` among ``labelled``.

    The prior's mean is ``above``, the parent's; as far as a row leans on its parent, it shares the
    parent's doubt, ``above_variance``.
    """
    spread = F.col("above") * (1 - F.col("above"))
    rate = F.col("blocked") / F.col("labelled")
    seen = counts.where("labelled > 0").agg(
        F.sum(F.col("labelled") * (rate - F.col("above")) ** 2 - spread), F.sum(spread * (F.col("labelled") - 1))).first()
    # Correlation of outcomes below one parent: 0 if they differ by chance alone, 1 if each is all or nothing.
    alike = min(max(seen[0] / seen[1], 0.001), 0.9) if seen[1] else 0.5
    prior = 1 / alike - 1
    strength = F.col("labelled") + prior
    counts = counts.withColumn("mean", (F.col("blocked") + prior * F.col("above")) / strength)
    own = F.col("mean") * (1 - F.col("mean")) / (strength + 1)
    return counts.withColumn("variance", own + (prior / strength) ** 2 * F.col("above_variance"))


def host_reputation(pages: DataFrame, deviations: float = 1.645) -> DataFrame:
    """``host``, ``labelled``, ``blocked``, ``mean`` and ``bound`` for each host of ``pages``.

    ``pages`` has ``host`` and ``blocked``, the outcome of a labelled page and null for others.
    ``mean`` is the posterior share of blocked pages and ``bound`` lies so many standard
    deviations below it. Without any labelled page nothing speaks against a host and both are 0.
    """
    spark = pages.sparkSession
    path = fresh_dir(spark, "hosts")
    pages.groupBy("host").agg(F.count("blocked").alias("labelled"), F.count_if("blocked").alias("blocked")) \
        .withColumns(host_levels(F.col("host"))).write.parquet(path)
    hosts = spark.read.parquet(path)
    both = [F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")]
    labelled, blocked = hosts.agg(*both).first()
    share = blocked / labelled if labelled else 0.0
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*both).withColumns({"above": F.lit(share), "above_variance": F.lit(0.0)}))
    above = [F.col("mean").alias("above"), F.col("variance").alias("above_variance")]
    domains = _shrunk(hosts.groupBy("domain", "suffix").agg(*both).join(suffixes.select("suffix", *above), "suffix"))
    judged = _shrunk(hosts.join(domains.select("domain", "suffix", *above), ["domain", "suffix"]))
    bound = F.greatest(F.lit(0.0), F.col("mean") - deviations * F.sqrt("variance"))
    return judged.select("host", "labelled", "blocked", "mean", bound.alias("bound"))


def judge_pages(pages: DataFrame, rules: dict[str, str], limit: float = 0.9, url_col: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to each page.

    ``rules`` maps ``host/path`` to its verdict; they are part of the plan, so keep to some
    hundreds. Pages that a rule fits are the labelled outcomes from which hosts get their
    reputation; it decides all other pages. Null and malformed URLs have an empty host, which
    counts as one more host. Columns of the same names are replaced; repeated rows stay.
    """
    url = F.col(url_col)
    new = ("host", "path", "rule", "verdict")
    kept = [F.col(c) for c in pages.columns if c not in new]
    found = pages.select(*kept, url_host(url).alias("host"), url_path(url).alias("path"))
    found = found.withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    bad = host_reputation(found.select("host", (by_rule == "block").alias("blocked"))).where(F.col("bound") > limit)
    by_host = F.when(F.col("_bad_host").isNotNull(), F.lit("block")).otherwise(F.lit("allow"))
    return found.join(bad.select("host", F.lit(True).alias("_bad_host")), "host", "left") \
        .withColumn("verdict", F.coalesce(by_rule, by_host)) \
        .select(*[c for c in pages.columns if c not in new], *new)
