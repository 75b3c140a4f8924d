"""Allow or block web addresses by rules and, where none applies, by path templates.

Each host's paths form a tree of segments, down to the deepest one. Segments that vary
(numbers, or values that lead to few of the paths below their parent) become
wildcards, which leaves few templates. The branches of all hosts then go through the same
step together, so that hosts laid out alike share templates. Labelled addresses, or those
that a rule judges, are the examples. A host's branch is merged with its like on other hosts
unless its share of blocked examples differs significantly from theirs. A
template is rejected when its smoothed share of blocked examples reaches a threshold.

Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.storage import stored

# (host, start of the path, verdict)
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
MANY_VALUES = 50
PRIOR_EXAMPLES = 2.0
MAX_BLOCKED_SHARE = 0.5
SIGNIFICANT = 3.0
HELD_OUT = 5

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What follows the first ://, up to /, ?, # or the end, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _UPPER.lower())


def path_of(url: Column) -> Column:
    """What follows the host, up to ?, # or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rule(urls: DataFrame, rules=RULES) -> DataFrame:
    """Add rule and its verdict: the longest one whose host is the address's or a parent, and whose path starts it."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, decision in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return urls.withColumns({"rule": rule, "ruled": verdict})


def path_templates(rows: DataFrame, *tree: str) -> DataFrame:
    """Add template to rows with a shape (an array of segments, the first one empty), one tree per value of ``tree``.

    From the root down, a segment stays as it is if it leads to at least one in MANY_VALUES
    of the rows below its parent, else it becomes a wildcard. Below a parent of few rows
    all stay, so only large branches are followed level by level.
    """
    level, ended, node = 1, [], [*tree, "template"]
    growing = rows.withColumn("template", F.get("shape", F.lit(0)))
    while True:
        segment = F.get("shape", F.lit(level))
        sizes = (growing.withColumn("segment", segment).where("segment is not null")
                 .groupBy(*node, "segment").agg(F.count(F.lit(1)).alias("size")))
        parents = sizes.groupBy(*node).agg(F.sum("size").alias("below"))
        common = (sizes.join(parents, node).where(F.col("size") * MANY_VALUES >= F.col("below"))
                  .groupBy(*node).agg(F.collect_list("segment").alias("common")))  # at most MANY_VALUES of them
        few = F.col("below") <= MANY_VALUES
        step = F.when(F.array_contains("common", segment), segment).otherwise("*")
        rest = F.array_join(F.slice("shape", F.lit(level + 1), F.size("shape")), "/")
        template = F.when(segment.isNull(), F.col("template")).otherwise(
            F.concat("template", F.lit("/"), F.when(few, rest).otherwise(step)))
        grown = stored(growing.join(parents.join(common, node, "left"), node, "left")
                       .select(*rows.columns, template.alias("template"), (segment.isNull() | few).alias("ended")),
                       "path_templates")
        ended.append(grown.where("ended").drop("ended"))
        growing = grown.where("not ended").drop("ended")
        if growing.isEmpty():
            return reduce(DataFrame.unionByName, ended)
        level += 1


def with_learned(urls: DataFrame) -> DataFrame:
    """Add template and learned, its verdict, to addresses with host, path and example (allow, block or null)."""
    urls = urls.withColumn("shape", F.split(F.regexp_replace(F.regexp_replace("path", "/+$", ""), "[0-9]+", "*"), "/"))
    shapes = urls.groupBy("host", "shape").agg(
        F.count("example").alias("n"), F.count(F.when(F.col("example") == "block", 1)).alias("blocked"))
    own = path_templates(shapes, "host").withColumnRenamed("template", "branch")
    branches = own.groupBy("host", "branch").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
    alike = path_templates(branches.withColumn("shape", F.split("branch", "/"))).drop("shape")
    merged = alike.groupBy("template").agg(F.sum("n").alias("all_n"), F.sum("blocked").alias("all_blocked"))
    common = (F.col("all_blocked") + PRIOR_EXAMPLES / 4) / (F.col("all_n") + PRIOR_EXAMPLES)
    mine = (F.col("blocked") + PRIOR_EXAMPLES * common) / (F.col("n") + PRIOR_EXAMPLES)
    off = F.abs(F.col("blocked") - F.col("n") * common) - 1  # one example more or less proves nothing
    stands_alone = off > SIGNIFICANT * F.sqrt(F.col("n") * common * (1 - common))
    purity = F.when(stands_alone, mine).otherwise(common)
    verdicts = alike.join(merged, "template").select(
        "host", "branch", "template", F.when(purity >= MAX_BLOCKED_SHARE, "block").otherwise("allow").alias("learned"))
    return urls.join(own.select("host", "shape", "branch").join(verdicts, ["host", "branch"]), ["host", "shape"]).drop(
        "shape", "branch")


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and template of every page's url.

    Where a rule fits, its verdict holds, otherwise that of the template. A null
    url, or one without ://, has an empty host and path. Without labelled examples
    a template is allowed. Repeated rows are judged alike; other columns are
    ignored; an empty table gives an empty result.
    """
    urls = with_rule(pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")), rules)
    return with_learned(urls.withColumnRenamed("ruled", "example")).select(
        "page_id", "host", "path", "rule", F.coalesce("example", "learned").alias("verdict"), "template")


def judge_labelled_urls(labels: DataFrame) -> DataFrame:
    """What path templates learned from people's labels say of each labelled address.

    Needs label_id, url and label (keep or drop; others teach nothing). One address in five,
    chosen by its hash, is held out and teaches nothing either, so that its verdict can be
    compared with its label. Returns label_id, host, path, label, held_out, verdict (keep or drop) and template.
    """
    held_out = F.coalesce(F.crc32("url") % HELD_OUT == 0, F.lit(False))
    example = F.when(F.col("label") == "drop", "block").when(F.col("label") == "keep", "allow")
    urls = labels.select("label_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "label",
                         held_out.alias("held_out"), F.when(~held_out, example).alias("example"))
    verdict = F.when(F.col("learned") == "block", "drop").otherwise("keep").alias("verdict")
    return with_learned(urls).select("label_id", "host", "path", "label", "held_out", verdict, "template")


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the addresses of all pages."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))


def run_labelled_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all labelled addresses, learned from four fifths of them."""
    return judge_labelled_urls(spark.read.parquet(f"{folder}/page_labels.parquet"))
