"""Removing boilerplate lines by the number of distinct sites that carry them.

A line counts as boilerplate when enough different sites hold it. The spread
is estimated with HyperLogLog sketches, which merge on the way to the
reducer, so a line that stands on a third of all pages costs no more than
any other; only lines whose estimate lies near the threshold are counted
exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import stage
from mercato.llm.text import row_key

LG_BUCKETS = 12
# Four standard errors of a sketch with 2^12 buckets (1.04 / 64 each).
NEAR = 4 * 1.04 / 2 ** (LG_BUCKETS / 2)


def spread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The ``line`` hashes held by at least ``min_sites`` distinct ``site`` hashes."""
    # Fewer occurrences than sites asked for can't qualify and need no sketch.
    frequent = lines.groupBy("line").count().where(F.col("count") >= min_sites).select("line")
    sketched = (lines.join(frequent, "line", "left_semi").groupBy("line")
                .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LG_BUCKETS))).alias("sites")))
    sketched = stage(sketched, "line-spread")
    margin = max(1.0, NEAR * min_sites)
    near = sketched.where(F.abs(F.col("sites") - min_sites) <= margin).select("line")
    exact = (lines.join(near, "line", "left_semi").select("line", "site").distinct()
             .groupBy("line").count().where(F.col("count") >= min_sites).select("line"))
    return sketched.where(F.col("sites") > min_sites + margin).select("line").unionByName(exact)


def remove_spread_lines(documents: DataFrame, min_sites: int = 5, text: str = "text",
                        site: str = "source", order: str = "doc_id") -> DataFrame:
    """``documents`` without lines that at least ``min_sites`` sites share.

    The first document by ``order`` keeps the line (its first occurrence), so
    no text vanishes from the corpus; all other occurrences go. Lines are
    compared without surrounding blanks; every line but a blank one counts,
    however short and in any script. Adds ``n_removed`` (lines removed); a column
    ``n_chars`` is brought up to date. Every input row is returned: a document
    may end up with an empty text, a NULL text stays NULL, a NULL site counts
    as one site, and equal rows are treated alike.
    """
    key = row_key(order, site, text)
    split = F.split(F.col("_text"), "\n")
    lines = (documents.select(key.alias("doc"), F.xxhash64(F.coalesce(F.col(site).cast("string"), F.lit("")))
                              .alias("site"), F.col(order).alias("rank"), F.col(text).alias("_text"))
             .where("_text is not null")
             .select("doc", "site", "rank", F.posexplode(split).alias("at", "_line"))
             .select("doc", "site", "rank", "at", F.trim(F.regexp_replace("_line", "[\\r\\t]", " ")).alias("_line"))
             .where(F.col("_line").rlike(r"\S"))
             .select("doc", "site", "rank", "at", F.xxhash64("_line").alias("line")))
    lines = stage(lines, "lines")
    spread = stage(spread_lines(lines, min_sites), "boilerplate-lines")
    held = lines.join(spread, "line")
    first = held.groupBy("line").agg(F.min(F.struct("rank", "doc", "at")).alias("first"))
    gone = (held.join(first, "line")
            .where(~(F.col("doc").eqNullSafe(F.col("first.doc")) & (F.col("at") == F.col("first.at"))))
            .groupBy("doc").agg(F.collect_set("at").alias("_gone")))
    kept = F.array_join(F.filter(F.split(F.col(text), "\n"),
                                 lambda _, i: ~F.array_contains(F.col("_gone"), i)), "\n")
    out = (documents.drop("n_removed").withColumn("_doc", key)
           .join(gone.withColumnRenamed("doc", "_doc"), "_doc", "left")
           .withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(kept))
           .withColumn("n_removed", F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone"))))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.when(F.col("_gone").isNull(), F.col("n_chars"))
                             .otherwise(F.length(text)).cast(documents.schema["n_chars"].dataType))
    return out.drop("_doc", "_gone")
