"""Mix the sources of a corpus to target weights by repeating or thinning their documents.

The words of each source are summed, every source gets a target by weight, and the target
over the source's words is its repetition rate.  A document is taken floor(rate) times, plus
once more with the fraction as probability; the draw is a hash of its id, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.llm.text import columns_of, read_documents, word_count
from fundspark.operators.ranking import ordered_position
from fundspark.session import materialize

#: Weights of the sources in code point order (null last), repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MOST_COPIES = 3
SEED = 20_011


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.0,
                   most: int = MOST_COPIES) -> DataFrame:
    """``(source, size)`` -> ``source, source_size, target``, one row per source.

    The targets share out ``share`` of all words by weight.  None exceeds ``most`` times its source's
    words; what that leaves over goes to the others by weight, until none is above.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = ordered_position(totals, [F.col("source").asc_nulls_last()], out="rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = materialize(ranked.select("source", "source_size", weight.alias("weight"),
                                        (F.col("source_size") * most).alias("most")), "sources")
    # A source is held at its most once level * weight exceeds it.  The level only rises, so this ends.
    level, held = 0.0, -1
    while True:
        above = F.col("most") < F.lit(level) * F.col("weight")
        row = sources.agg(F.sum("source_size").alias("all"), F.count_if(above).alias("held"),
                          F.sum(F.when(above, F.col("most"))).alias("fixed"),
                          F.sum(F.when(~above, F.col("weight"))).alias("free")).first()
        if row["held"] == held or not row["free"]:
            break
        held, level = row["held"], max(0.0, share * (row["all"] or 0) - (row["fixed"] or 0)) / row["free"]
    target = F.least(F.lit(level) * F.col("weight"), F.col("most").cast("double"))
    return sources.select("source", "source_size", target.alias("target"))


def with_copies(docs: DataFrame, targets: DataFrame, most: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (how often the mix takes the row) to ``(doc_id, source)`` rows."""
    by = targets.withColumnRenamed("source", "_source")  # a few rows per source: the planner sizes the join
    joined = docs.join(by, docs["source"].eqNullSafe(by["_source"])).drop("_source")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return joined.withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.0) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with the same columns.

    Null texts have no words; a source without words is left out.  Rows with one doc_id are taken alike.
    """
    targets = source_targets(docs.select("source", word_count("text").alias("size")), weights, share)
    plan = materialize(targets, "targets")
    rate_only = docs.select(F.struct(*columns_of(docs.columns)).alias("row"), "doc_id", "source")
    copies = with_copies(rate_only, plan)
    return copies.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix takes each document, with its source's words and target."""
    docs = read_documents(spark, tables_dir)
    sized = materialize(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    found = with_copies(sized, materialize(source_targets(sized), "targets"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
