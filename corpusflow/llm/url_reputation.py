"""URL filtering by fixed rules and by the reputation of hosts.

Rules name a host and a path prefix; the longest one that fits decides. Other
pages are judged by their host: the labelled outcomes of its pages are shrunk
towards those of its registered domain, these towards its suffix, and these
towards all pages, each with a beta prior whose weight is estimated from the
data. A host is blocked when even the favourable bound of its posterior share
of bad pages is too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.common import let, small_enough
from corpusflow.session import cut_lineage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Labels under which the registries of many countries give out names, as in 'co.uk'.
COUNTRY_REGISTRIES = (
    "ac co com edu firm gen go gob gouv gov govt gv id ind info lg ltd me mil ne net nhs nom "
    "or org plc police pro res sch school web"
).split()

# Weight of a prior in pages: limits of the estimate.
PRIOR_PAGES = (2.0, 1_000.0)
# Standard deviations below the posterior mean at which a host is judged.
BOUND_DEVIATIONS = 1.645
MAX_BAD_SHARE = 0.5

# Symbols that ordinary text seldom has, and their highest share in a good page.
SYMBOLS = "#*$%|"
MAX_SYMBOL_SHARE = 0.05


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased."""
    found = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def has_broken_text(html: Column) -> Column:
    """Whether a page's visible text is littered with symbols; null without text."""
    seen = F.regexp_replace(
        html, r"(?s)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[#\w]+;", " "
    )
    characters = F.length(F.regexp_replace(seen, r"\s+", ""))
    symbols = F.length(F.regexp_replace(seen, f"[^{SYMBOLS}]+", ""))
    return F.when(characters > 0, symbols > MAX_SYMBOL_SHARE * characters)


def registered_domain(host: Column) -> tuple[Column, Column]:
    """The registered domain of a host and the public suffix that it was taken under.

    The suffix is the last label, or the last two where a country's registry gives out
    names below them; the domain is one label more. A port counts to neither, and a
    numeric address is a domain of its own without a suffix.
    """
    name = F.regexp_replace(host, r":[0-9]*\z", "")
    last_two = F.substring_index(name, ".", -2)
    below_registry = last_two.rlike(rf"\A(?:{'|'.join(COUNTRY_REGISTRIES)})\.[a-z]{{2}}\z")
    numeric = name.rlike(r"\A(?:[0-9]+(?:\.[0-9]+){3}|\[.*)\z")
    domain = F.when(below_registry, F.substring_index(name, ".", -3)).otherwise(last_two)
    suffix = F.when(below_registry, last_two).otherwise(F.substring_index(name, ".", -1))
    return F.when(numeric, name).otherwise(domain), F.when(numeric, "").otherwise(suffix)


def _host_and_parents(host: Column) -> Column:
    """The host and every domain above it."""
    return let(
        F.split(host, r"\."),
        lambda labels: F.transform(
            labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")
        ),
    )


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``(page_row, rule, action)`` of the longest rule that fits each page.

    ``rules`` has ``rule_host``, ``rule_path`` and ``action``. A rule fits its
    host and all subdomains if the page's path starts with the rule's path.
    """
    known = small_enough(rules)
    named = pages.filter("host != ''").select(
        "page_row", "path", F.explode(_host_and_parents(F.col("host"))).alias("name")
    )
    rule = F.concat("rule_host", "rule_path")
    return (
        named.join(known, F.col("name") == F.col("rule_host"))
        .filter(F.startswith("path", "rule_path"))
        .groupBy("page_row")
        .agg(F.max(F.struct(F.length(rule).alias("size"), rule.alias("rule"), "action")).alias("best"))
        .select(F.col("page_row").alias("ruled_row"), "best.rule", "best.action")
    )


def _prior_pages(children: DataFrame) -> float:
    """Weight of the beta prior of a level by the method of moments.

    ``children`` has ``n``, ``bad`` and the prior mean ``expected``. The spread
    of the observed shares beyond binomial noise says how far children differ
    from their parent: the less they do, the heavier the prior.
    """
    noise = F.col("expected") * (1 - F.col("expected"))
    found = children.agg(
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("expected"), 2)).alias("spread"),
        F.sum(noise).alias("noise"),
        F.sum((F.col("n") - 1) * noise).alias("room"),
    ).first()
    low, high = PRIOR_PAGES
    if not found["room"]:
        return low
    # E[spread] = noise + room / (prior + 1)
    beyond = (found["spread"] - found["noise"]) / found["room"]
    return high if beyond <= 1 / (high + 1) else max(low, 1 / beyond - 1)


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``(host, n_labelled, bad_share, bad_low)`` of every host.

    ``outcomes`` has one row per page: ``host`` and ``bad`` (boolean, null if
    the page is unlabelled). ``bad_share`` is the posterior mean and
    ``bad_low`` its lower bound. Without any label every host has the even
    prior.
    """
    domain, suffix = registered_domain(F.col("host"))
    counts = cut_lineage(
        outcomes.groupBy("host").agg(
            F.count("bad").cast("double").alias("n"),
            F.sum(F.coalesce("bad", F.lit(False)).cast("double")).alias("bad"),
        )
    ).withColumns({"domain": domain, "suffix": suffix})
    overall = counts.agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("share")).first()["share"]

    def posterior(level: DataFrame) -> tuple[DataFrame, float]:
        pages = _prior_pages(level.filter("n > 0"))
        mean = (F.col("bad") + pages * F.col("expected")) / (F.col("n") + pages)
        return level.withColumn("share", mean), pages

    def summed(*names: str) -> DataFrame:
        return counts.groupBy(*names).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))

    suffixes, _ = posterior(
        summed("suffix").withColumn("expected", F.lit(0.5 if overall is None else overall))
    )
    domains, _ = posterior(
        summed("domain", "suffix").join(
            suffixes.select("suffix", F.col("share").alias("expected")), "suffix"
        )
    )
    hosts, pages = posterior(
        counts.join(domains.select("domain", F.col("share").alias("expected")), "domain")
    )
    share = F.col("share")
    deviation = F.sqrt(share * (1 - share) / (F.col("n") + pages + 1))
    return hosts.select(
        "host",
        F.col("n").cast("long").alias("n_labelled"),
        share.alias("bad_share"),
        F.greatest(share - BOUND_DEVIATIONS * deviation, F.lit(0.0)).alias("bad_low"),
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    bad: Column,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """A verdict for every page.

    Returns ``(page_id, host, path, rule, verdict, n_labelled, bad_low)``.
    ``bad`` is the labelled outcome of a page as a column over ``pages`` (null
    if unlabelled). A null URL or one without ``://`` has an empty host and
    path, fits no rule and is judged with all others of that kind. Repeated
    rows are judged one by one; other columns are not read. An empty table
    gives an empty result.
    """
    parsed = cut_lineage(
        pages.select(
            F.monotonically_increasing_id().alias("page_row"),
            F.col(id_col).alias("page_id"),
            url_host(F.col(url_col)).alias("host"),
            url_path(F.col(url_col)).alias("path"),
            bad.alias("bad"),
        )
    )
    ruled = match_rules(parsed, rules)
    hosts = small_enough(host_reputation(parsed.select("host", "bad"))).withColumnRenamed(
        "host", "known_host"
    )
    judged = F.when(F.col("bad_low") > MAX_BAD_SHARE, "block").otherwise("allow")
    return (
        parsed.join(hosts, F.col("host") == F.col("known_host"), "left")
        .join(ruled, F.col("page_row") == F.col("ruled_row"), "left")
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            F.coalesce("action", judged).alias("verdict"),
            "n_labelled",
            "bad_low",
        )
    )
