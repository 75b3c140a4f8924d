"""A Merkle manifest of a document table, and the check of received texts against it.

Every document is a leaf of its source's tree; at most 16 neighbouring nodes share a
parent, and the roots of all sources form one more tree above. A node is labelled
with the interval of leaf ranks it covers, so nesting of intervals says who is whose
ancestor: from the top level down, each level joins its parents on the rank bucket
that holds both, and a node's siblings are what its interval leaves of its parent.
No join has more than 16 rows of one parent, however many documents a source has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.llm.storage import stored

FANOUT = 16
NO_STEPS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(doc_id: Column, source: Column, lang: Column, n_chars: Column, text: Column) -> Column:
    """Digest of a document's fields, each written as its length in bytes, a colon and its value, or - if null."""
    fields = [c.cast("string") for c in (doc_id, source, lang, n_chars, text)]
    return digest(*[F.when(c.isNull(), "-").otherwise(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c))
                    for c in fields])


def _ranked(leaves: DataFrame, *order: str) -> DataFrame:
    """Leaves with the interval [lo, hi) of their rank in their tree, and the tree's size."""
    laid = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}),
                  "manifest_ranks")
    stretches = laid.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    # One row per tree and partition that holds some of it.
    tree = Window.partitionBy("tree")
    shifts = stretches.select("tree", "part", F.sum("n").over(tree).alias("size"),
                              (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    lo = F.col("at") + F.col("shift")
    return laid.join(shifts, ["tree", "part"]).withColumns({"lo": lo, "hi": lo + 1}).drop("part", "at", "shift")


def _levels(leaves: DataFrame, *carried: str) -> list[DataFrame]:
    """The inner nodes of every tree, a table per level; each node holds its children.

    A lone leaf is the root of its tree, so the lowest level repeats its digest.
    """
    levels, nodes, width, columns = [], leaves, FANOUT, ["lo", "hi", "digest", *carried]
    while True:
        runs = nodes.groupBy("tree", "size", F.floor(F.col("lo") / width).alias("bucket")).agg(
            F.sort_array(F.collect_list(F.struct(*columns))).alias("children"))
        runs = stored(runs.select(
            "tree", "size", "bucket", "children", F.col("children")[0]["lo"].alias("lo"),
            F.element_at("children", -1)["hi"].alias("hi"),
            F.when(F.col("size") == 1, F.col("children")[0]["digest"])
            .otherwise(digest(F.array_join("children.digest", ""))).alias("digest")), "manifest_level")
        levels.append(runs)
        nodes = runs.where(F.col("hi") - F.col("lo") < F.col("size"))
        if nodes.isEmpty():
            return levels
        width, columns = width * FANOUT, ["lo", "hi", "digest"]


def _siblings(children: str, lo: Column, hi: Column) -> Column:
    """What the interval [lo, hi) leaves of its parent: the digests before it and after it."""
    def joined(outside):
        return F.array_join(F.transform(F.filter(children, outside), lambda c: c["digest"]), "")

    return F.struct(joined(lambda c: c["hi"] <= lo).alias("before"), joined(lambda c: c["lo"] >= hi).alias("after"))


def _tops(levels: list[DataFrame]) -> DataFrame:
    """tree and digest of the node that covers a whole tree, for every tree."""
    tops = [level.where(F.col("hi") - F.col("lo") == F.col("size")).select("tree", "digest") for level in levels]
    out = tops[0]
    for top in tops[1:]:
        out = out.unionByName(top)
    return out


def _leaves_with_steps(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Every leaf with its steps to the top: the siblings' digests on each level, lowest first.

    ``roots`` gives per tree the steps above it and further columns to carry along.
    """
    carried = [c for c in roots.columns if c not in ("tree", "steps")]
    whole = F.col("hi") - F.col("lo") == F.col("size")
    above = None
    for height in range(len(levels), 0, -1):
        nodes = levels[height - 1].drop("digest")
        placed = nodes.where(whole).join(roots, "tree")
        if above is not None:
            parents = above.select("tree", F.col("bucket").alias("above_bucket"), F.col("lo").alias("above_lo"),
                                   F.col("hi").alias("above_hi"), F.col("children").alias("family"),
                                   F.col("steps").alias("above_steps"), *carried)
            inner = nodes.where(~whole).withColumn("above_bucket", F.floor(F.col("lo") / FANOUT ** (height + 1)))
            inner = inner.join(parents, ["tree", "above_bucket"]).where("above_lo <= lo AND hi <= above_hi")
            steps = F.concat(F.array(_siblings("family", F.col("lo"), F.col("hi"))), "above_steps")
            placed = placed.unionByName(inner.withColumn("steps", steps).select(placed.columns))
        above = placed
    leaves = above.select("*", F.explode("children").alias("leaf"))
    own = F.array(_siblings("children", F.col("leaf.lo"), F.col("leaf.hi")))
    return leaves.select("leaf.*", F.when(F.col("size") == 1, F.col("steps"))
                         .otherwise(F.concat(own, "steps")).alias("steps"), *carried)


def document_manifest(docs: DataFrame, received_text: str = "text") -> DataFrame:
    """The manifest of all documents, and whether each received text still belongs to it.

    Needs doc_id, source, lang, n_chars and text; ``received_text`` names the column
    with the text as it arrived (the other fields are taken as they are), and other
    columns are ignored. Leaves follow each other by doc_id, sources by their bytes, null first.
    Returns one row per row of ``docs``: doc_id, leaf, subroot (of the source), root,
    proof (siblings' digests before and after the node, from the leaf up), folded_root
    (from the received text and the proof) and verified (folded_root equals root).

    Null fields have a digest of their own; a null doc_id comes first. Rows that
    share a doc_id are leaves side by side, ordered by digest, each with its own proof.
    An empty table gives an empty result.
    """
    def leaf(text: str) -> Column:
        return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.col(text))

    changed = ~F.col(received_text).eqNullSafe(F.col("text"))
    leaves = stored(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"), "doc_id",
        leaf("text").alias("digest"), F.when(changed, leaf(received_text)).alias("received")), "manifest_leaves")
    levels = _levels(_ranked(leaves, "doc_id", "digest"), "doc_id", "received")

    sources = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    upper = _levels(_ranked(sources, "source"), "source")
    no_steps = _tops(upper).select("tree", F.col("digest").alias("root"), F.array().cast(NO_STEPS).alias("steps"))
    roots = _leaves_with_steps(upper, no_steps).select(
        F.col("source").alias("tree"), "steps", F.col("digest").alias("subroot"), "root")

    folded = F.aggregate("steps", F.coalesce("received", "digest"),
                         lambda node, step: digest(step["before"], node, step["after"]))
    return (_leaves_with_steps(levels, stored(roots, "manifest_roots"))
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.col("steps").alias("proof"),
                    folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
