"""Mix sources to target weights by Sainte-Lague apportionment.

The mix is allotted in blocks of equally many words.  Blocks go to sources by
highest quotient ``weight / (2 * seats + 1)``, and each source's blocks go to
its shards the same way, so every shard holds an integer quota.  A shard lines
its documents up in a seeded order and takes as many blocks as its quota says
from the front, starting over when the quota exceeds the shard.  What a shard
cannot take, because its documents are already repeated as often as allowed,
passes to the source's other shards.

All of it is DataFrame expressions.  Shards spread a source of any size over
many tasks; per source and shard there is one small row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def sainte_lague(parties: DataFrame, house: list[str], party: list[str], weight: str,
                 seats: str, won: str) -> DataFrame:
    """Seats per party: ``seats`` of each house go to the highest quotients weight / (2k - 1).

    The seats that quotients above a safe level win are counted directly; only the
    about two quotients per party around the cut are ranked, so the number of
    seats does not matter.  Ties go to the first party in the order of ``party``.
    """
    whole = Window.partitionBy(*[F.col(c) for c in house]) if house else Window.partitionBy(F.lit(0))
    n, total, k = F.count(F.lit(1)).over(whole), F.sum(weight).over(whole), F.col(seats)

    def above(level: Column) -> Column:
        return F.when(total > 0, F.floor((F.col(weight) / total * level + 1) / 2)).otherwise(0)

    sized = parties.select(
        *house, *party, weight, seats,
        F.when(2 * k > n, above((2 * k - n) * (1 - 1e-12))).otherwise(0).cast("long").alias("_sure"),
        (above((2 * k + n) * (1 + 1e-12)) + 1).cast("long").alias("_most"),
    ).withColumn("_free", k - F.sum("_sure").over(whole))
    quotients = sized.select("*", F.explode(F.sequence("_sure", "_most")).alias("_seat")).withColumn(
        "_quotient", F.when((F.col("_seat") > F.col("_sure")) & (F.col(weight) > 0),
                            F.col(weight) / (2 * F.col("_seat") - 1)))
    ranked = quotients.withColumn("_rank", F.row_number().over(
        whole.orderBy(F.col("_quotient").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in party])))
    takes = F.col("_quotient").isNotNull() & (F.col("_rank") <= F.col("_free"))
    return ranked.groupBy(*house, *party).agg(
        (F.first("_sure") + F.sum(F.when(takes, 1).otherwise(0))).cast("long").alias(won))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: int) -> DataFrame:
    """Words each source should give: ``share`` of all words by weight, at most ``repeats`` times its own.

    ``sizes`` has one row per source (source, source_size).  Weights repeat along the
    sources in code point order, a NULL source last.  What a full source cannot take is
    shared among the rest by weight.  With sources sorted by size over weight, the common
    level (words per unit of weight) is the highest level any prefix of full sources leaves.
    """
    every = Window.partitionBy(F.lit(0))
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limit = F.col("source_size") * float(repeats)
    before = every.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int")))
        .withColumn("_level", left / open_weight)
        .withColumn("target", F.least(limit, F.max("_level").over(every) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mix_sources(docs: DataFrame, size: Column, weights: tuple[float, ...] = (3, 1, 2),
                share: float = 1.5, repeats: int = 2, block_words: int = 32,
                shard_rows: int = 20_000, seed: int = 42) -> DataFrame:
    """Every row of ``docs`` with size, source_size, target and taken (words the mix takes).

    ``docs`` needs ``doc_id`` and ``source``; all its columns are returned in the struct
    ``doc``, so other columns may have any name.  ``taken`` counts repeats: a document taken
    once and a half gives all its words once and its first half again.  Empty documents and
    sources take nothing; repeated rows count as documents of their own; equal input gives
    equal output.
    """
    rows = docs.select(
        F.struct("*").alias("doc"), F.col("source"), size.cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("_draw"))
    shards = max(1, -(-docs.count() // shard_rows))
    rows = rows.withColumn("shard", F.pmod(F.col("_draw"), F.lit(shards)))
    held = rows.groupBy("source", "shard").agg(F.sum("size").cast("double").alias("shard_size"))
    targets = source_targets(
        held.groupBy("source").agg(F.sum("shard_size").cast("long").alias("source_size")),
        weights, share, repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long")
    by_source = sainte_lague(targets.withColumn("blocks", blocks), [], ["source"], "target", "blocks", "quota")
    plan = targets.join(by_source.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    per_shard = held.join(plan.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    quotas = sainte_lague(per_shard, ["source"], ["shard"], "shard_size", "quota", "shard_quota")
    plan = per_shard.join(
        quotas.select(F.col("source").alias("_s"), F.col("shard").alias("_n"), "shard_quota"),
        F.col("source").eqNullSafe(F.col("_s")) & (F.col("shard") == F.col("_n")),
    ).withColumns({"_full": (F.col("shard_size") * repeats).cast("long"), "_asked": F.col("shard_quota") * block_words})
    # What full shards cannot take goes to those with room, in their order.
    shards_before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    room, lacking = F.greatest(F.col("_full") - F.col("_asked"), F.lit(0)), F.greatest(F.col("_asked") - F.col("_full"), F.lit(0))
    more = F.sum(lacking).over(Window.partitionBy("source")) - F.coalesce(F.sum(room).over(shards_before), F.lit(0))
    plan = plan.select(
        F.col("source").alias("_s"), F.col("shard").alias("_n"), "source_size", "target",
        (F.least("_asked", "_full") + F.greatest(F.lit(0), F.least(room, more))).alias("_words"),
        F.col("shard_size").cast("long").alias("_all"))
    drawn = Window.partitionBy("source", "shard").orderBy("_draw", "doc.doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    again = F.when(F.col("_all") > 0, F.col("_words") % F.col("_all") - F.col("_before")).otherwise(0)
    passes = F.when(F.col("_all") > 0, F.floor(F.col("_words") / F.col("_all"))).otherwise(0)
    return (
        rows.withColumn("_before", F.coalesce(F.sum("size").over(drawn), F.lit(0)))
        .join(plan, F.col("source").eqNullSafe(F.col("_s")) & (F.col("shard") == F.col("_n")))
        .select("doc", "size", "source_size", "target",
                (passes * F.col("size") + F.greatest(F.lit(0), F.least(again, F.col("size")))).cast("long").alias("taken"))
    )


def word_count(text: str) -> Column:
    """Number of words (runs of characters other than space and U+0009 to U+000D); NULL: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row per copy taken, the last one cut to its share.

    A cut text keeps its first words with the white space between them.
    """
    taken, size = F.col("taken"), F.col("size")
    words = F.split("doc.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return (
        mix_sources(docs, word_count("text"), **options).where(taken > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.ceil(taken / size).cast("int"))))
        .withColumn("_part", F.least(size, taken - (F.col("_copy") - 1) * size).cast("int"))
        .withColumn("_text", F.when(F.col("_part") == size, F.col("doc.text"))
                    .otherwise(F.array_join(F.slice(words, F.lit(1), F.col("_part")), "")))
        .select(*[F.col("_text" if c == "text" else f"doc.`{c}`").alias(c) for c in docs.columns])
    )


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the training mix takes from each document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return mix_sources(docs, F.col("size")).select("doc.doc_id", "size", "source_size", "target", "taken")
