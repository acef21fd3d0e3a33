"""Mix sources to target shares, in a training order that follows a curriculum.

Each source supplies a target number of words. Its documents, in a seeded order, form a line
of words that is read as often as the target needs; a reading whose middle lies before the target
is taken whole. A source's weight may change during training: the integral of its weight schedule
is its cumulative demand for words, and inverting that demand gives each reading its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlab.llm.ordering import running_totals
from flowlab.llm.workspace import Workspace
from flowlab.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), repeats: int = 3) -> DataFrame:
    """Target words per source, from ``sizes`` (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and share the words of all
    sources by weight. A target stops at ``repeats`` times its source's size; the excess is
    shared again by weight until no target is above. The table has one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    at = (F.row_number().over(order) - 1) % len(weights)
    sizes = sizes.withColumns({"source_no": F.row_number().over(order),
                               "weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (at + 1).cast("int")),
                               "most": F.col("source_size") * float(repeats)})
    # Sources reach their limits in the order of most / weight: with every source before a row
    # at its limit, the rest is shared by the weights from that row on.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    sizes = sizes.withColumns({"_all": F.sum("source_size").over(everything),
                               "_full": F.coalesce(F.sum("most").over(before), F.lit(0.0)),
                               "_rest": F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))})
    sizes = sizes.withColumn("_level", (F.col("_all") - F.col("_full")) / F.col("_rest"))
    open_level = F.min(F.when(F.col("_level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "source_no", "_level"))).over(everything)
    target = F.least(F.col("most"), F.coalesce(open_level["_level"] * F.col("weight"), F.col("most")))
    return sizes.select("source", "source_no", "source_size", "weight", target.alias("target"))


def plan_mix(rows: DataFrame, workspace: Workspace, seed: int = 17, ramp: float = 0.5,
             weights: tuple[float, ...] = (1, 2, 3), repeats: int = 3) -> DataFrame:
    """How often, and when, each row of ``rows`` (key, source, size, copies) is read.

    Adds source_size, target, ``readings`` (0 to ``repeats``) and ``positions`` (one per
    reading, 0 to 1). ``copies`` equal rows share one plan. A source of the heaviest weight
    grows by ``ramp`` over the training, one of the lightest fades by as much. Rows of
    size 0 are read as often as their neighbours; a source without words is read once,
    since repeating or leaving it out changes no total.
    """
    rows = rows.withColumn("_words", F.col("size") * F.col("copies"))
    sizes = workspace.save(rows.groupBy("source").agg(F.sum("_words").alias("source_size")), "sizes")
    targets = workspace.save(source_targets(sizes, weights, repeats), "targets")
    same = rows["source"].eqNullSafe(targets["source"])
    rows = rows.join(targets.select("source", "source_no", "source_size", "weight", "target"), same).drop(targets["source"])
    placed = running_totals(rows, [F.xxhash64(F.lit(seed), "key"), F.col("key")], "_words", workspace, "source_no")
    start = [F.col("total_before") + F.col("source_size") * n for n in range(repeats)]
    taken = [s + F.col("_words") / 2 < F.col("target") for s in start]
    taken[0] |= F.col("source_size") == 0
    # Demand up to time t is target * (t + slope * (t*t - t)); this is its inverse.
    middle = (min(weights) + max(weights)) / 2
    slope = (F.col("weight") - middle) / max(max(weights) - middle, 1e-9) * ramp
    placed = placed.withColumn("_slope", slope)

    def position(s: Column) -> Column:
        share = F.coalesce(F.try_divide(s, F.col("target")), F.lit(0.0))
        a = F.col("_slope")
        # The form of the root that stays exact as the slope nears 0.
        return 2 * share / ((1 - a) + F.sqrt((1 - a) * (1 - a) + 4 * a * share))

    positions = F.array_compact(F.array(*[F.when(t, position(s)) for t, s in zip(taken, start)]))
    return (placed.withColumn("positions", positions).withColumn("readings", F.size("positions"))
            .drop("_words", "_slope", "rows_before", "total_before", "source_no", "weight"))


def _row() -> Column:
    """What equal rows, which share a plan, have in common."""
    return F.xxhash64("doc_id", "source", "text")


def _plan_documents(docs: DataFrame, workspace: Workspace, key: Column, **settings) -> DataFrame:
    slim = docs.select(_row().alias("row"), key.alias("key"), "source", word_count(F.col("text")).alias("size"))
    return plan_mix(slim.groupBy("row", "key", "source", "size").agg(F.count(F.lit(1)).alias("copies")), workspace, **settings)


def _in_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as they are read, sorted by the position of each reading."""
    plan = plan.where("readings > 0").select(F.col("row").alias("_row"), "positions")
    mixed = docs.withColumn("_row", _row()).join(plan, "_row").drop("_row")
    mixed = mixed.withColumn("_position", F.explode("positions")).drop("positions")
    return mixed.repartitionByRange("_position", F.xxhash64("doc_id")).sortWithinPartitions("_position").drop("_position")


def mix_documents(docs: DataFrame, workspace: Workspace, **settings) -> DataFrame:
    """The documents in training order, each row repeated as often as the mix reads it.

    Returns the columns of ``docs``. Rows with equal id, source and text share one plan; null
    ids, sources and texts take part like any other value.
    """
    return _in_order(docs, _plan_documents(docs, workspace, _row(), **settings))


def mix_to_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents in training order; return the words found there of every document, with its source's size and target."""
    docs, workspace = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"), Workspace(spark, "mix")
    plan = workspace.save(_plan_documents(docs, workspace, F.xxhash64("doc_id")), "plan")
    mixed = workspace.save(_in_order(docs, plan), "mixed")
    found = mixed.groupBy(_row().alias("row")).agg(F.sum(word_count(F.col("text"))).alias("words"))
    rows = docs.select("doc_id", _row().alias("row")).join(plan, "row").join(found, "row", "left")
    taken = F.coalesce(F.expr("words div copies"), F.lit(0)).cast("long")
    return rows.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "readings", "positions")
