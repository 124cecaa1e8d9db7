"""URL verdicts from rules and, beyond them, from a tree of path templates.

Addresses that a rule decides are the labelled ones. The path of every address
becomes a template of its host: segments with digits are wildcards, and so is
a segment that few of the host's addresses have at that place. A branch whose
share of blocked addresses doesn't differ from that of its siblings under the
same parent, by a test of proportions, is merged with them. The purity of a
template is its blocked share, smoothed towards that of equal templates on
all hosts and of all labelled addresses; templates above the limit are
rejected.

Only built-in column functions are used. Tables shrink to one row per host and
path shape before anything is learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm.common import read_table, written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: (host and path prefix, verdict); a rule covers the host's subdomains.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))
#: A segment stays as it is if this share of its host's addresses has it.
LEAST_SHARE = 0.02
SMOOTHING = 5.0
MOST_BLOCKED = 0.5
#: Standard errors within which branches count as alike.
ALIKE = 2.0


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What stands after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, else null."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def path_shape(path: Column) -> Column:
    """The path with a star for each segment that holds a digit; its file extension stays."""
    return F.regexp_replace(path, r"(?<=/)[^/]*[0-9][^/]*?(\.[A-Za-z]+)?(?=/|$)", "*$1")


def path_templates(shapes: DataFrame) -> DataFrame:
    """``host, shape, template``: rare segments of a host become wildcards.

    ``shapes`` has ``host, shape, urls``, one row per host and shape.
    """
    segments = shapes.select("host", "shape", "urls", F.posexplode(F.split("shape", "/")).alias("place", "segment"))
    support = segments.groupBy("host", "place", "segment").agg(F.sum("urls").alias("support"))
    total = shapes.groupBy("host").agg(F.sum("urls").alias("total"))
    common = (support.join(total, "host").where(F.col("support") >= F.greatest(F.lit(2), LEAST_SHARE * F.col("total")))
              .select("host", "place", "segment", F.lit(True).alias("common")))
    named = segments.join(common, ["host", "place", "segment"], "left").select(
        "host", "shape", "place",
        F.when(F.col("common") | F.col("segment").contains("*") | (F.col("segment") == ""), F.col("segment"))
        .otherwise("*").alias("segment"))
    parts = F.transform(F.sort_array(F.collect_list(F.struct("place", "segment"))), lambda part: part["segment"])
    return named.groupBy("host", "shape").agg(F.array_join(parts, "/").alias("template"))


def template_verdicts(shapes: DataFrame) -> DataFrame:
    """``host, shape, template, purity``: the smoothed blocked share per shape.

    ``shapes`` has ``host, shape, urls, labelled, blocked``.
    """
    sums = [F.sum(name).alias(name) for name in ("labelled", "blocked")]
    known = written(shapes.join(path_templates(shapes), ["host", "shape"]), "url-templates")
    parent = F.regexp_replace("template", r"[^/]*/?$", "")
    branches = known.groupBy("host", "template").agg(*sums).withColumn("parent", parent)
    siblings = branches.groupBy("host", "parent").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("b"))
    share = F.col("b") / F.greatest("n", F.lit(1))
    apart = F.abs(F.col("blocked") - F.col("labelled") * share)
    alike = apart <= ALIKE * F.sqrt(F.col("labelled") * share * (1 - share)) + 1e-9
    judged = branches.join(siblings, ["host", "parent"]).withColumn("alike", alike)
    merged = judged.where("alike").groupBy("host", "parent").agg(
        F.sum("labelled").alias("merged_labelled"), F.sum("blocked").alias("merged_blocked"))
    own = judged.join(merged, ["host", "parent"], "left").select(
        "host", "template",
        F.when(F.col("alike"), F.col("merged_labelled")).otherwise(F.col("labelled")).alias("labelled"),
        F.when(F.col("alike"), F.col("merged_blocked")).otherwise(F.col("blocked")).alias("blocked"))
    everywhere = known.groupBy("template").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("b"))
    labelled, blocked = known.agg(F.sum("labelled"), F.sum("blocked")).first()
    prior = (F.col("b") + SMOOTHING * ((blocked or 0) + 1) / ((labelled or 0) + 2)) / (F.col("n") + SMOOTHING)
    purity = (F.col("blocked") + SMOOTHING * prior) / (F.col("labelled") + SMOOTHING)
    scored = own.join(everywhere, "template").select("host", "template", purity.alias("purity"))
    return known.select("host", "shape", "template").join(scored, ["host", "template"])


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, purity`` of every row.

    Addresses that are null or lack ``://`` have an empty host and path and are
    judged as one template. Repeated rows stay; other columns are ignored.
    """
    url = F.col("url")
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    rows = parts.select("page_id", "host", "path", path_shape(F.col("path")).alias("shape"), found.alias("found"))
    shapes = rows.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("urls"), F.count("found").alias("labelled"),
        F.count(F.when(F.col("found.verdict") == "block", 1)).alias("blocked"))
    verdicts = template_verdicts(written(shapes, "url-shapes"))
    learned = F.when(F.col("purity") > MOST_BLOCKED, "block").otherwise("allow")
    return rows.join(verdicts, ["host", "shape"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), learned).alias("verdict"), "template", "purity")


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page address, by rule or by its path template."""
    return judge_urls(read_table(spark, data_dir, "pages"))
