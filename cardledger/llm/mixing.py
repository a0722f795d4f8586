"""Mixes sources to target weights by weighted sampling within each source.

Every source gets a target number of words. A target above the source's size first takes whole passes
(epochs) over it; what is left is filled by Efraimidis-Spirakis sampling: each document draws an exponential key, divided by
its quality weight, and documents are taken in the order of their keys until their running total reaches the target.

Keys fall into equal ranges. The words in each range tell in which one a target is reached, so only
the documents of that range are sorted, however large a source is.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.operators.broadcast import broadcast_if_small

MAX_EPOCHS = 3
SEED = 42
# Ranges that a source's sampling keys are split into.
RANGES = 1 << 12


def count_words(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for a null text."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([len((text.as_py() or b"").split()) for text in texts.cast(pa.binary())], pa.int64())

    return run(text)


def source_targets(sizes: DataFrame, weights: DataFrame, budget: int | None = None, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    ``sizes`` holds ``source, source_size``, ``weights`` a positive ``weight`` for every source. The budget, by default the
    size of all sources together, is shared by weight. A target stops at ``max_epochs`` times its source's
    size, and what is cut off is shared anew among the others until no target is above. A budget that
    even so exceeds all sources leaves each at its limit.
    """
    w = F.col("weight").cast("double")
    limit = F.col("source_size") * F.lit(float(max_epochs))
    known = sizes.join(weights, sizes["source"].eqNullSafe(weights["source"])).select(sizes["source"], "source_size", w.alias("weight"))
    known = known.checkpoint()
    if budget is None:
        budget = known.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        # Sources that the present share fills up stay full, since the share of the others only grows.
        filled = limit <= F.col("weight") * share
        stopped, taken, open_weight = known.agg(
            F.count_if(filled), F.sum(F.when(filled, limit).otherwise(0.0)), F.sum(F.when(filled, 0.0).otherwise(F.col("weight")))
        ).first()
        if stopped == full or not open_weight:
            break
        full, share = stopped, max(0.0, budget - taken) / open_weight
    return known.select("source", "source_size", F.least(limit, F.col("weight") * share).alias("target"))


def sampling_key(doc_id: Column, quality: Column, seed: int = SEED) -> Column:
    """An exponential key that favours documents in proportion to their quality, the same in every run."""
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 0.5) / F.lit(float(1 << 53))
    return -F.log(drawn) / quality


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """How many words of every document the mix takes: ``doc_id, size, source, source_size, target, taken``.

    ``docs`` needs ``doc_id, source, size``, ``size`` being a number of words (``count_words``); a positive ``quality`` column is
    used if there is one, with 1 for a null, and other columns are ignored. ``weights`` holds ``source, weight``; a source without a weight is left out of the
    mix, with a null target. The last document that a target reaches is taken in part, so a source's total
    misses its target by less than a word. ``taken`` counts repeats: a document may be
    taken up to ``max_epochs`` times, rounded up. Repeated rows are documents of their own. Documents without words take none.
    """
    quality = F.coalesce(F.col("quality"), F.lit(1.0)) if "quality" in docs.columns else F.lit(1.0)
    rows = docs.select("doc_id", "source", "size", sampling_key(docs["doc_id"], quality, seed).alias("key"))
    # Keys grow without bound; one minus their exponential lies between 0 and 1.
    rows = rows.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * RANGES)).checkpoint()
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("words")).checkpoint()
    sizes = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = (
        source_targets(sizes, weights, budget, max_epochs)
        .withColumn("epochs", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
        .withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    )
    before = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
    # The range in which a source's rest is used up, and how much of the rest is left there.
    reached = (
        ranges.withColumn("before", before)
        .join(targets.withColumnRenamed("source", "target_source"), F.col("source").eqNullSafe(F.col("target_source")))
        .where("before <= rest AND rest < before + words")
        .select("target_source", F.col("range").alias("last_range"), (F.col("rest") - F.col("before")).alias("left"))
    )
    plan = broadcast_if_small(
        sizes.withColumnRenamed("source", "name")
        .join(targets.drop("source_size"), F.col("name").eqNullSafe(F.col("source")), "left")
        .drop("source")
        .join(reached, F.col("name").eqNullSafe(F.col("target_source")), "left")
        .drop("target_source")
    )
    known = rows.join(plan, rows["source"].eqNullSafe(plan["name"])).drop("name")
    in_last = F.coalesce(F.col("range") == F.col("last_range"), F.lit(False))
    order = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    part = F.greatest(F.lit(0), F.least("size", F.col("left") - F.coalesce(F.sum("size").over(order), F.lit(0))))
    # Without such a range the rest is nothing, or the whole source.
    whole = F.when(F.col("range") < F.coalesce("last_range", F.when(F.col("rest") > 0, RANGES + 1), F.lit(-1)), F.col("size")).otherwise(0)
    drawn = known.where(~in_last).withColumn("drawn", whole).unionByName(known.where(in_last).withColumn("drawn", part))
    return drawn.select(
        "doc_id",
        "size",
        "source",
        "source_size",
        "target",
        F.coalesce(F.col("epochs") * F.col("size") + F.col("drawn"), F.lit(0)).cast("long").alias("taken"),
    )
