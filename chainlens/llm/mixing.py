"""Mixing sources to target weights, with whole copies of documents.

Every document of a source has the same expected number of copies. Pivotal rounding makes the
numbers whole: of two documents with a fractional copy, one gives words to the other until one of
the fractions is 0 or 1, in a random direction whose mean changes nothing. The words of a pair
stay the same, so a source ends at its target but for its last fraction. Small groups are rounded
side by side, and what is left of each group meets in the next level of a tree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.text import WORD
from chainlens.session import written

GROUP = 256  # documents rounded together


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5,
                most: float = 2.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies.

    ``docs`` has doc_id, text and source; other columns are ignored. A size is a number of words.
    The mix has ``total`` times the words of all documents. Sources in order of their names, null
    last, share them by ``weights``, which repeat; no source gets more than ``most`` times its
    words, and what is above is shared by the others.

    Every row of ``docs`` has a row here. Texts without words, null ones included, have size 0 and
    change no sum. Repeated rows get the same number of copies. The result depends on the rows and
    ``seed`` only.
    """
    sized = written(docs.select("doc_id", "source", F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")), "sizes")
    units = sized.groupBy("source", "doc_id", "size").agg(F.count(F.lit(1)).alias("rows"))
    targets = source_targets(sized, weights, total, most).withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0)
    items = (units.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("least", F.floor(rate + 1e-12))
             .withColumn("share", F.greatest(F.lit(0.0), rate - F.col("least"))))
    item = F.struct((-F.col("size") * F.col("rows")).cast("double").alias("order"), "doc_id",
                    "size", "rows", "source_size", "target", "least", "share")
    left = items.where("size > 0").select("source", "documents", item.alias("item"))
    done = [items.where("size = 0").select("source", item.alias("item"))]
    largest = items.agg(F.max("documents")).first()[0] or 0
    width = 1
    while width < largest or width == 1:
        width *= GROUP
        part = F.pmod(F.xxhash64("item.doc_id", "item.size", F.lit(seed)),
                      F.ceil(F.col("documents") / width))
        rounded = written(left.groupBy("source", part.alias("part")).agg(
            F.first("documents").alias("documents"),
            _rounded(F.sort_array(F.collect_list("item")), seed).alias("state")), "rounding")
        done.append(rounded.select("source", F.explode("state.done").alias("item")))
        left = rounded.select("source", "documents", F.col("state.open").alias("item"))
    chance = _uniform(F.lit(seed), F.col("item.doc_id"), F.col("item.size"))
    done.append(left.select("source", F.col("item").withField(
        "share", (chance < F.col("item.share")).cast("double")).alias("item")))
    return (reduce(DataFrame.unionByName, done).select("source", "item.*")
            .withColumn("copies", (F.col("least") + F.round("share")).cast("int"))
            .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def source_targets(sized: DataFrame, weights: tuple[float, ...], total: float,
                   most: float) -> DataFrame:
    """Words each source gives to the mix: source, documents, source_size, target.

    With the sources in order of their limit for one unit of weight, those at their limit come
    first: a source is at its limit if an equal share of the rest would reach it.
    """
    sources = sized.groupBy("source").agg(F.count(F.lit(1)).alias("documents"),
                                          F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*(F.lit(float(x)) for x in weights)), place % len(weights))
    limit = most * F.col("source_size")
    rising = Window.orderBy("unit_limit", "source")
    everything = Window.partitionBy()
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    words = total * F.sum("source_size").over(everything)
    rest = words - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(rising.rowsBetween(Window.currentRow,
                                                      Window.unboundedFollowing))
    return (sources.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("unit_limit", F.col("limit") / F.col("weight"))
            .withColumn("unit", rest / sharing)
            .withColumn("level", F.min(F.when(F.col("unit") < F.col("unit_limit"), F.struct(
                "unit_limit", "source", "unit"))).over(everything)["unit"])
            .select("source", "documents", "source_size",
                    F.when(F.col("unit") >= F.col("unit_limit"), F.col("limit"))
                    .otherwise(F.col("weight") * F.col("level")).alias("target")))


def _rounded(items: Column, seed: int) -> Column:
    """Round the shares of a group one after the other: struct<open, done>. ``open`` is the item
    whose share is left, ``done`` has those with share 0 or 1."""
    def step(state: Column, b: Column) -> Column:
        a = state["open"]
        wa, wb = -a["order"], -b["order"]
        up_a, up_b = (1 - a["share"]) * wa, b["share"] * wb  # a gains, b gives
        down_a, down_b = a["share"] * wa, (1 - b["share"]) * wb  # a gives, b gains
        up, down = F.least(up_a, up_b), F.least(down_a, down_b)
        rises = _uniform(F.lit(seed), a["doc_id"], a["size"], b["doc_id"], b["size"]
                         ) * (up + down) <= down
        a_ends = F.when(rises, up_a <= up_b).otherwise(down_a <= down_b)
        ended = F.when(a_ends, a.withField("share", F.when(rises, 1.0).otherwise(0.0))).otherwise(
            b.withField("share", F.when(rises, 0.0).otherwise(1.0)))
        moved = F.when(rises, up).otherwise(-down)
        going = F.when(a_ends, b.withField("share", _within(b["share"] - moved / wb))).otherwise(
            a.withField("share", _within(a["share"] + moved / wa)))
        return F.struct(going.alias("open"),
                        F.array_append(state["done"], ended).alias("done"))

    start = F.struct(F.get(items, F.lit(0)).alias("open"), F.slice(items, 1, 0).alias("done"))
    return F.aggregate(F.slice(items, 2, F.size(items)), start, step)


def _within(share: Column) -> Column:
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), share))


def _uniform(*keys: Column) -> Column:
    """A number from 0 to 1 that depends on the keys only."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 53)) / float(1 << 53)
