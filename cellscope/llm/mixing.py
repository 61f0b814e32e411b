"""Mixing sources to target weights by Sainte-Lague apportionment.

The corpus is dealt in blocks of equally many words. For every output shard
the blocks go to the sources with the highest quotients target / (2n - 1),
which gives each source a whole number of blocks there. A source's documents
stand in a seeded order. From a seeded start onwards, every shard takes as many of
its blocks as the shard's own quota says, each beginning where the shard before it ended,
around the source's end and again as often as the quotas ask.

Everything is DataFrame work. Word offsets inside a source come from sums per
slice of its seeded order, so a source holding most of the corpus is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 32
SLICES = 1024
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words in a text column; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Target words of every source, from ``source`` and ``size`` rows.

    Sources in code point order, NULL last, weigh ``weights`` in turn and share
    the words of the whole corpus. No target exceeds ``most`` times its source;
    the excess goes to the others by weight. One row per source: a source table
    is small, so its windows need no partitions.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    ranked = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most))
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    return (ranked.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target")))


def shard_quotas(targets: DataFrame, shards: int = 16, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Blocks of every source in every shard: ``source``, ``shard``, ``quota``.

    A house of h seats differs from rounded shares by at most half the number
    of sources, so only that many quotients around each share are ranked.
    """
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    base = (targets.where("target > 0")
            .withColumn("all", F.sum("target").over(every)).withColumn("sources", F.count("*").over(every))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
            .withColumn("seats", F.floor(F.floor(F.col("all") / block_words) * (F.col("shard") + 1) / shards))
            .withColumn("spare", F.ceil(F.col("sources") / 2) + 1)
            .withColumn("sure", F.greatest(F.lit(0), F.floor(F.col("target") * F.col("seats") / F.col("all") + 0.5)
                                           - F.col("spare")))
            .withColumn("left", F.col("seats") - F.sum("sure").over(Window.partitionBy("shard"))))
    quotient = F.col("target") / (2 * F.col("seat") - 1)
    ranking = Window.partitionBy("shard").orderBy(quotient.desc(), F.col("source").asc_nulls_last())
    won = (base.withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, F.col("sure") + 2 * F.col("spare") + 1)))
           .withColumn("rank", F.row_number().over(ranking))
           .groupBy("source", "shard").agg((F.first("sure") + F.count_if(F.col("rank") <= F.col("left"))).alias("held")))
    earlier = F.lag("held", 1, 0).over(Window.partitionBy("source").orderBy("shard"))
    return won.select("source", "shard", (F.col("held") - earlier).alias("quota"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                seed: int = 17, shards: int = 16, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words of every document the mix takes, repeats counted.

    Returns the id, ``size``, ``source_size``, ``target``, ``taken`` and ``shards``,
    the words that each output shard takes of them. All but two documents of a
    source are taken whole, equally often or once more, though shards may share one.
    Documents without words, NULL texts included, have ``taken`` 0 and no shards.
    """
    return _mixed_rows(docs, F.col(id_col), id_col, source_col, text_col, seed, shards, block_words).withColumnRenamed("row", id_col)


def _mixed_rows(docs: DataFrame, row: Column, id_col: str, source_col: str, text_col: str, seed: int, shards: int,
                block_words: int) -> DataFrame:
    """The counts of :func:`mix_sources` beside ``row``, an expression over each input row."""
    sizes = docs.select(row.alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        word_count(text_col).alias("size"), F.xxhash64(F.lit(seed), id_col, text_col).alias("order"))
    targets = source_targets(sizes)
    same = lambda one, two: F.col(one).eqNullSafe(F.col(two))
    upto_shard = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    stretches = (shard_quotas(targets, shards, block_words).withColumn("to", F.sum("quota").over(upto_shard) * block_words)
                 .groupBy(F.col("source").alias("quota_source"))
                 .agg(F.collect_list(F.struct("shard", (F.col("to") - F.col("quota") * block_words).alias("from"), "to"))
                      .alias("stretches")))
    plan = (targets.withColumnRenamed("source", "plan_source").join(stretches, same("plan_source", "quota_source"), "left")
            .withColumn("start", F.when(F.col("source_size") > 0, F.pmod(F.xxhash64(F.lit(seed), "plan_source"),
                                                                       F.col("source_size"))).otherwise(0)))

    # Texts take part in the order, so that rows without an id or with a repeated one spread as well.
    ordered = sizes.withColumn("slice", F.shiftrightunsigned("order", 64 - SLICES.bit_length() + 1))
    slices = ordered.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(F.col("source").alias("slice_source"), F.col("slice").alias("slice_number"),
                           F.coalesce(F.sum("words").over(upto), F.lit(0)).alias("base"))
    slices = slices.join(plan, same("slice_source", "plan_source"))
    inside = Window.partitionBy("source", "slice").orderBy("order", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = ordered.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    # A source is laid out again and again; a shard takes the words of its stretch, counted from the start.
    at = F.col("base") + F.col("before") - F.col("start")
    most = F.col("source_size") * MOST_REPEATS

    def words(stretch: Column) -> Column:
        stop = F.least(stretch["to"], most)
        rounds = [at + F.col("source_size") * i for i in range(MOST_REPEATS + 1)]
        return sum((F.greatest(F.lit(0), F.least(low + F.col("size"), stop) - F.greatest(low, stretch["from"])) for low in rounds),
                   F.lit(0)).cast("long")

    by_shard = F.filter(F.transform("stretches", lambda s: F.struct(s["shard"].alias("shard"), words(s).alias("words"))),
                        lambda part: part["words"] > 0)
    nothing = F.array().cast("array<struct<shard:int,words:bigint>>")
    return (placed.join(slices, same("source", "slice_source") & (F.col("slice") == F.col("slice_number")))
            .select("row", "size", "source_size", "target", F.array_sort(F.coalesce(by_shard, nothing)).alias("shards"))
            .select("row", "size", "source_size", "target",
                    F.aggregate("shards", F.lit(0).cast("long"), lambda n, part: n + part["words"]).alias("taken"), "shards"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                    seed: int = 17, shards: int = 16, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken, rounded to whole copies.

    Every input row counts by itself, whether its id is missing, repeated or unique.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = _mixed_rows(docs, whole, id_col, source_col, text_col, seed, shards, block_words).where("size > 0")
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")
