"""Mix documents so that their sources reach target weights, by Sainte-Laguë apportionment of equal word blocks.

A mix is planned in blocks of equally many words. Blocks go to sources, and then to the shards of each source, by
the highest quotients target / 1, target / 3, target / 5, ... Each shard lays its documents on a circle in a seeded
order and the mix takes its quota as a run of blocks from a seeded place, going round again where a source has to
repeat. So almost every document is taken whole, and a rerun takes the same words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.llm.staging import staged
from tripkit.llm.text import word_count


def apportion(units: DataFrame, group: list[str], key: list[str], share: str, seats: str) -> DataFrame:
    """Deal each group's ``seats`` to its units by highest quotients ``share / (2k - 1)``; adds ``quota``.

    Seats far above the dividing line are given by arithmetic. Only the few quotients near it are ranked, about
    eight for each unit, whatever the number of seats. Equal quotients go to the smaller key; a unit without a
    share gets none.
    """
    whole = Window.partitionBy(*group)
    fair = F.col(share) * F.col(seats) / F.sum(share).over(whole)
    near = F.ceil(F.col("fair") * 2 * F.count("*").over(whole) / F.greatest(F.col(seats), F.lit(1))).cast("long") + 1
    base = units.where(F.col(share) > 0).withColumn("fair", fair).withColumn("near", near).withColumn(
        "sure", F.greatest(F.lit(0).cast("long"), F.floor(F.col("fair") + 0.5) - F.col("near")))
    base = base.withColumn("left", F.col(seats) - F.sum("sure").over(whole))
    rivals = base.select(*group, *[k for k in key if k not in group], "left", share, F.explode(F.sequence("sure", F.col("sure") + 2 * F.col("near"))).alias("k"))
    order = Window.partitionBy(*group).orderBy((F.col(share) / (2 * F.col("k") + 1)).desc(), *[F.col(k).asc_nulls_last() for k in key], "k")
    won = rivals.withColumn("place", F.row_number().over(order)).where("place <= left").groupBy(*dict.fromkeys([*group, *key])).agg(F.count("*").alias("won"))
    keys = list(dict.fromkeys([*group, *key]))
    won = won.select(*[F.col(k).alias(f"won_{k}") for k in keys], "won")
    same = [F.col(k).eqNullSafe(F.col(f"won_{k}")) for k in keys]
    joined = base.join(won, same, "left")
    return joined.select(*units.columns, (F.col("sure") + F.coalesce("won", F.lit(0))).alias("quota"))


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` words to (source, source_size): shares by weight, none above ``most`` times its size.

    Sources take the weights in code-point order, null last, repeating. What a full source can't take is shared
    again by weight; that ends at one common level, so each target is the smaller of the cap and level * weight.
    The table has one row for each source, which is all that its ordered windows ever see.
    """
    every = Window.partitionBy(F.lit(0))
    by_name = every.orderBy(F.col("source").asc_nulls_last())
    ranked = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int")))
    full = ranked.withColumn("cap", F.col("source_size") * float(most))
    by_need = every.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(every) * float(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return full.withColumn("level", level).withColumn("target", F.least("cap", F.max("level").over(every) * F.col("weight"))).select("source", "source_size", "target")


def _overlap(start: Column, end: Column) -> Column:
    return F.greatest(F.lit(0), F.least(F.col("at") + F.col("size"), end) - F.greatest(F.col("at"), start))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2, block: int = 16,
        shard_words: int = 1 << 20, seed: int = 42, carry: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken, copies) for every row of ``docs``.

    ``taken`` is the number of words the mix takes from the document, repeats counted; ``copies`` rounds that to
    whole documents. The mix holds ``share`` times all words. A null text has size 0 and is never taken; rows
    without a source form a source of their own, the last in order. Repeated rows and rows without an id count as
    documents of their own, and ties are broken by id. An empty table, or one without words, gives targets of 0.
    Columns named in ``carry`` are returned too.

    Sources are cut into shards of about ``shard_words`` words, so no task orders the whole of a large source.
    """
    sizes = staged(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count(F.col("text")).alias("size"), *carry,
                              F.coalesce(F.col("doc_id").cast("long"), -1 - F.monotonically_increasing_id()).alias("own_key")), "mix-sizes")
    sources = staged(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "mix-sources")
    planned = sources.withColumn("blocks", F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block).cast("long")).withColumn("all", F.lit(0))
    quotas = staged(apportion(planned, ["all"], ["source"], "target", "blocks").select(F.col("source").alias("name"), F.col("quota").alias("blocks")), "mix-sources")
    known = sources.join(quotas, F.col("source").eqNullSafe(F.col("name")), "left").select(
        F.col("source").alias("name"), "source_size", "target", F.coalesce("blocks", F.lit(0)).alias("blocks"))
    placed = sizes.join(known, F.col("source").eqNullSafe(F.col("name")), "left").drop("name").withColumn(
        "shard", F.expr(f"pmod(xxhash64(own_key, {seed}), cast(ceil(greatest(source_size, 1) / {shard_words}) as long))"))
    shards = placed.groupBy("source", "shard", "blocks").agg(F.sum("size").alias("length"))
    dealt = apportion(shards, ["source"], ["shard"], "length", "blocks").select(F.col("source").alias("name"), F.col("shard").alias("part"), "length", "quota")
    laid = placed.join(dealt, F.col("source").eqNullSafe(F.col("name")) & (F.col("shard") == F.col("part")), "left")
    circle = Window.partitionBy("source", "shard").orderBy(F.xxhash64("own_key", F.lit(seed + 1)), "own_key", "size").rowsBetween(Window.unboundedPreceding, -1)
    run = F.least(F.col("quota") * block, (F.col("length") * most).cast("long"))
    laid = laid.withColumn("at", F.coalesce(F.sum("size").over(circle), F.lit(0))).withColumn("rounds", F.expr("0L")).withColumn("run", run)
    laid = laid.withColumn("rounds", F.floor(F.col("run") / F.col("length"))).withColumn("rest", F.col("run") % F.col("length"))
    laid = laid.withColumn("from", F.expr(f"{block} * pmod(xxhash64(source, shard, {seed}), cast(ceil(length / {block}) as long))"))
    to = F.col("from") + F.col("rest")
    partly = _overlap(F.col("from"), F.least(to, F.col("length"))) + _overlap(F.lit(0), to - F.col("length"))
    middle = F.pmod(F.col("at") + F.floor(F.col("size") / 2) - F.col("from"), F.col("length")) < F.col("rest")
    return laid.select(
        "doc_id", "source", "size", "source_size", "target", *carry,
        F.coalesce(F.col("rounds") * F.col("size") + partly, F.lit(0)).cast("long").alias("taken"),
        F.when(F.col("size") > 0, F.coalesce(F.col("rounds") + middle.cast("int"), F.lit(0))).otherwise(0).cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: left out, once, or repeated.

    Each row is taken as often as the mix says for it, whether or not its id is missing or repeated.
    """
    rows = staged(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("mixed_row")), "mix-rows")
    copies = mix(rows.select("doc.doc_id", "doc.source", "doc.text", "mixed_row"), carry=("mixed_row",), **options)
    taken = rows.join(copies.where("copies > 0").select("mixed_row", "copies"), "mixed_row")
    return taken.select("doc", F.explode(F.expr("sequence(1, copies)"))).select("doc.*")


def run_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """The landed documents mixed at weights 5, 2, 1 over their sources, to 150% of all words."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "size", "source_size", "target", "taken")
