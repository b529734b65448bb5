"""Exact nearest binary codes by incremental multi-index hashing.

A code is cut into segments, and every distinct code is filed under the value of each.  A query looks up
its own segment values first, then those one bit away, two bits away, and so on.  Once all segments are
searched to radius r, every code within ``segments * (r + 1) - 1`` bits has been met: a query is done when
its k-th best verified distance is no larger.  Copies of a code are searched once.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundspark.llm.text import read_documents
from fundspark.session import materialize

WORD_BITS = 64
QUERY_STEP = 50


def sign_codes(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id, code``: one bit for each number, set if it is above 0, in 64-bit words.

    Null and NaN numbers give 0; a shorter vector is filled up with 0; rows with a null id or vector have no code.
    """
    words = vectors.agg(F.ceil(F.max(F.size(vector)) / WORD_BITS)).first()[0] or 1

    def word(j: Column) -> Column:
        bits = F.transform(F.slice(vector, (j * WORD_BITS + 1).cast("int"), WORD_BITS), lambda x, i: F.when(
            (x > 0) & ~F.isnan(x), F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
        return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))

    kept = vectors.where(F.col(id_column).isNotNull() & F.col(vector).isNotNull())
    return kept.select(F.col(id_column).alias("id"), F.array(*[word(F.lit(j)) for j in range(int(words))]).alias("code"))


def _segment_distances(a: str, b: str, words: int, width: int) -> list[Column]:
    """Differing bits of two codes in each segment."""
    mask = F.lit((1 << width) - 1)
    differing = [F.col(a)[j].bitwiseXOR(F.col(b)[j]) for j in range(words)]
    return [F.bit_count(F.shiftrightunsigned(x, s * width).bitwiseAND(mask)) for x in differing for s in range(WORD_BITS // width)]


def _segments(codes: DataFrame, width: int) -> DataFrame:
    """One row per code and segment: its number and its value."""
    per = WORD_BITS // width
    cut = lambda w, j: F.transform(F.sequence(F.lit(0), F.lit(per - 1)), lambda s: F.struct(
        (j * per + s).alias("segment"),
        F.call_function("shiftrightunsigned", w, (s * width).cast("int")).bitwiseAND(F.lit((1 << width) - 1)).alias("value")))
    return codes.withColumn("part", F.explode(F.flatten(F.transform("code", cut)))).select(*codes.columns, "part.*")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(id, code)`` tables -> ``query_id, rank, neighbor_id, distance``: the k nearest rows of each query.

    Ties go to the smaller id; a query that is a row itself finds itself.  With fewer than k rows all are returned.
    """
    by_id = Window.partitionBy("code").orderBy("id")
    # Of many copies only the k smallest ids can be among the nearest.
    firsts = codes.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k)
    known = materialize(firsts.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")), "codes")
    asked = materialize(queries.select(F.col("code").alias("query")).distinct(), "queries")
    stats = known.agg(F.count("*").alias("n"), F.max(F.size("code")).alias("words"), F.sum(F.size("ids")).alias("rows")).first()
    if not stats["n"]:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, neighbor_id long, distance int")
    width = 8 if stats["n"] < 1 << 12 else 16  # about one code for each value of a segment
    segments, most = stats["words"] * WORD_BITS // width, min(k, stats["rows"])
    index = materialize(_segments(known, width), "segments")
    # Only codes no further than the k-th best so far leave the join.
    open_, best, done = asked.withColumn("worst", F.lit(stats["words"] * WORD_BITS)), None, None
    best_first = Window.partitionBy("query").orderBy("distance", "neighbor_id")
    apart = _segment_distances("query", "code", stats["words"], width)
    # A pair meets in every segment within the radius; it counts where its closest segment comes first.
    first_meeting = F.array_position(F.array(*apart), F.least(*apart)) == F.col("segment") + 1
    codes_first = Window.partitionBy("query").orderBy("distance", F.col("ids")[0])
    for radius in range(width + 1):
        flips = [sum(1 << b for b in bits) for bits in combinations(range(width), radius)]
        masks = queries.sparkSession.createDataFrame([(m,) for m in flips], "flip int")  # 12,870 at most
        probes = _segments(open_.withColumnRenamed("query", "code"), width).crossJoin(F.broadcast(masks)).select(
            F.col("code").alias("query"), "worst", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
        distance = sum(apart[1:], apart[0])
        met = probes.join(index, ["segment", "value"]).where(first_meeting & (distance <= F.col("worst"))).select(
            "query", "ids", distance.alias("distance"))
        # The k nearest rows lie in the k nearest codes, ordered by distance and smallest id.
        near = met.withColumn("rank", F.row_number().over(codes_first)).where(F.col("rank") <= k)
        found = near.select("query", "distance", F.explode("ids").alias("neighbor_id"))
        if best is not None:
            found = found.unionByName(best.join(open_, "query", "left_semi"))
        best = materialize(found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).drop("rank"), "best")
        covered = segments * (radius + 1) - 1
        reached = best.groupBy("query").agg(F.count("*").alias("n"), F.max("distance").alias("worst")).where(F.col("n") >= most)
        reached = materialize(reached.select("query", "worst"), "reached")
        ended = reached.where((F.col("worst") <= covered) | F.lit(radius == width)).select("query")
        final = best.join(ended, "query")
        done = final if done is None else done.unionByName(final)
        left = open_.join(ended, "query", "left_anti").withColumnRenamed("worst", "before")
        open_ = materialize(left.join(reached, "query", "left").select("query", F.coalesce("worst", "before").alias("worst")), "open")
        if open_.isEmpty():
            break
    ranked = done.withColumn("rank", F.row_number().over(best_first))
    return queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(ranked, "query").select(
        "query_id", "rank", "neighbor_id", "distance")


def embedding_neighbors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k nearest sign codes, among all embeddings, of every embedding whose id is divisible by 50."""
    codes = materialize(sign_codes(read_documents(spark, tables_dir, "embeddings")), "signs")
    return nearest_codes(codes, codes.where(F.col("id") % QUERY_STEP == 0), k)
