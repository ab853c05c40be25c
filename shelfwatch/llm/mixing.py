"""Mix sources to target weights by capped water-filling and seeded repetition.

Everything is joins, aggregates and windows. Windows run over the table of
sources (one row each), over a source's strata (a bounded number), or within one
stratum, so a source that holds most of the corpus is spread like any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.text import whole, word_count
from shelfwatch.session import checkpoint_dir

WEIGHTS = (5.0, 2.0, 1.0)
EPOCHS = 3
CLASSES = 16  # of sizes, for each doubling
STRATA = 256  # per source and class, so that a class of a hot source is spread
KEYS = ("source", "class", "stratum")


def targets(sources: DataFrame, weights: Sequence[float], epochs: int) -> DataFrame:
    """Add each source's ``target`` to ``source, source_size``.

    Sources take the weights in turn, by code point, null last, and share the total
    size by weight. A source stops at ``epochs`` times its size; what it leaves is
    shared among the others by weight, until none is above its cap. Sorted by cap
    over weight, the capped sources come first, which settles all rounds at once.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.select(
        "*", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(epochs)).alias("cap"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    upto, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(upto), F.lit(0.0))
    level = weighed.select("*", (left / F.sum("weight").over(after)).alias("level"))
    open_level = F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))
    first_open = F.first(open_level, ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    share = F.coalesce(F.least("cap", first_open * F.col("weight")), F.col("cap"))
    return level.select("source", "source_size", share.alias("target"))


def choices(classes: DataFrame, goal: DataFrame, seed: int) -> DataFrame:
    """``source, class, chosen``: how many documents of each class of sizes the mix takes once more.

    Goes through a source's classes from the longest documents to the shortest and
    passes on what each choice leaves owing, so that the last and smallest settle it.
    """
    owing = "cast(0 as double)"
    state = f"named_struct('owed', {owing}, 'chosen', cast(array() as array<struct<class:int,chosen:bigint>>))"
    mean = "greatest(c.words / c.n, 1.0)"
    luck = f"pmod(xxhash64({int(seed)}, source, c.class), 1000) / 1000.0"
    take = f"greatest(0L, least(c.n, cast(floor((s.owed + part * c.words) / {mean} + {luck}) as bigint)))"
    step = (f"named_struct('owed', s.owed + part * c.words - {take} * {mean}, "
            f"'chosen', s.chosen || array(named_struct('class', c.class, 'chosen', {take})))")
    listed = classes.groupBy("source").agg(F.reverse(F.array_sort(F.collect_list(F.struct("class", "n", "words")))).alias("classes"))
    parts = goal.select(F.col("source").alias("of"), F.expr("target / source_size - floor(target / source_size)").alias("part"))
    both = listed.join(parts, F.col("source").eqNullSafe(F.col("of"))).withColumn("part", F.coalesce("part", F.lit(0.0)))
    return both.select("source", F.explode(F.expr(f"aggregate(classes, {state}, (s, c) -> {step}).chosen")).alias("c")).select("source", "c.*")


def repetitions(docs: DataFrame, payload: Column, weights: Sequence[float] = WEIGHTS, epochs: int = EPOCHS,
                seed: int = 0) -> DataFrame:
    """``payload, size, source_size, target, copies``: how often the mix takes each document.

    A source's rate is its target over its size. Each document is taken the whole
    part of the rate, and a seeded choice once more. The choice is made by classes of
    like sizes, so that even a small source with a few long documents comes near its
    target, and evenly within each class.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    sized = docs.select(payload.alias("payload"), F.col("source").cast("string").alias("source"),
                        word_count(whole()).alias("size"), key.alias("key"))
    sized = sized.withColumns({"class": F.floor(F.log2(F.col("size") + 1.0) * CLASSES).cast("int"),
                               "stratum": F.pmod("key", F.lit(STRATA)).cast("int")})
    checkpoint_dir(docs.sparkSession)
    # Kept, so that what follows from the strata does not measure every text again.
    strata = sized.groupBy("source", "class", "stratum").agg(F.count("*").alias("n"), F.sum("size").alias("words")).checkpoint()
    classes = strata.groupBy("source", "class").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    goal = targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, epochs)
    whole_class = Window.partitionBy("source", "class")
    before = whole_class.orderBy("stratum").rowsBetween(Window.unboundedPreceding, -1)
    plan = strata.select("source", "class", "stratum", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                         F.sum("n").over(whole_class).alias("of_class"))
    for table, keys in ((goal, ("source",)), (choices(classes, goal, seed), ("source", "class"))):
        other = table.select(*(F.col(c).alias(f"{c}_" if c in keys else c) for c in table.columns))
        plan = plan.join(other, reduce(and_, (F.col(c).eqNullSafe(F.col(f"{c}_")) for c in keys))).drop(*(f"{c}_" for c in keys))
    plan = plan.select(*(F.col(c).alias(f"{c}_") for c in KEYS), "before", "of_class", "chosen", "source_size", "target")
    within = Window.partitionBy(*KEYS).orderBy("size", "key")
    ranked = sized.withColumn("rank", F.row_number().over(within)).join(
        plan, reduce(and_, (F.col(c).eqNullSafe(F.col(f"{c}_")) for c in KEYS)))
    more = F.expr("(rank + before) * chosen div of_class - (rank + before - 1) * chosen div of_class")
    rate = F.coalesce(F.floor(F.expr("target / source_size")), F.lit(0))
    return ranked.select("payload", "size", "source_size", "target", (rate + more).cast("int").alias("copies"))


def mix_sizes(docs: DataFrame, weights: Sequence[float] = WEIGHTS, epochs: int = EPOCHS, seed: int = 0) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes of it.

    A null text has no words, a null source is a source of its own, repeated rows
    count each. Runs with the same seed take the same.
    """
    found = repetitions(docs, F.col("doc_id"), weights, epochs, seed)
    return found.select(F.col("payload").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, epochs: int = EPOCHS, seed: int = 0) -> DataFrame:
    """The mixed corpus: the documents' rows, each as often as the mix takes it."""
    found = repetitions(docs, F.struct(*(F.col(f"`{c}`") for c in docs.columns)), weights, epochs, seed)
    return found.where("copies > 0").select("payload", F.explode(F.sequence(F.lit(1), "copies"))).select("payload.*")
