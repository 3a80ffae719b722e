"""Mix sources by temperature: raise their token shares to a power and repeat documents to match.

A power of 1 keeps the natural shares, 0 makes all sources equal. The power is
bisected to meet a limit on repetition or a target entropy. Then every source is
read in epochs: whole ones, and a last one that takes blocks of documents in a
permuted order until the token budget of the source is spent.

Source totals stay a distributed table. One aggregation evaluates several powers
at a time, so a few passes over that small table find the power.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.quality import words_of
from tickvault.llm.staged import staged

#: Tables of sources up to this number of rows are broadcast; longer ones are joined by a shuffle.
BROADCAST_SOURCES = 200_000
POWERS_PER_PASS = 15


def _measure(shares: DataFrame, powers: list[float]) -> list[tuple[float, float]]:
    """For each power, the entropy (nats) of the mix, and how much more often its
    most repeated source is read than its least repeated one."""
    raised = [(F.pow("share", F.lit(a)), a) for a in powers]
    row = shares.agg(F.min("share").alias("low"), F.max("share").alias("high"),
                     *[F.sum(q).alias(f"z{i}") for i, (q, _) in enumerate(raised)],
                     *[F.sum(q * F.log("share")).alias(f"l{i}") for i, (q, _) in enumerate(raised)]).first()
    return [(math.log(row[f"z{i}"]) - a * row[f"l{i}"] / row[f"z{i}"], (row["low"] / row["high"]) ** (a - 1))
            for i, a in enumerate(powers)]


def find_power(shares: DataFrame, max_repeats: float | None = None, min_entropy: float | None = None) -> float:
    """The power between 0 and 1 that meets the target: the flattest mix that reads
    no source over ``max_repeats`` times as often as another, or the one nearest
    to the natural mix with at least ``min_entropy`` nats (0 if none has)."""
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("give either max_repeats or min_entropy")
    low, high = 0.0, 1.0
    for _ in range(4):
        powers = [low + (high - low) * i / (POWERS_PER_PASS + 1) for i in range(POWERS_PER_PASS + 2)]
        # Both measures fall as the power rises.
        above = [repeats > max_repeats if min_entropy is None else entropy >= min_entropy
                 for entropy, repeats in _measure(shares, powers)]
        n = sum(above)
        if n in (0, len(powers)):
            return powers[0] if n == 0 else powers[-1]
        low, high = powers[n - 1], powers[n]
    return high if min_entropy is None else low


def mix(docs: DataFrame, max_repeats: float | None = None, min_entropy: float | None = None,
        token_budget: int | None = None, blocks: int = 1024, seed: int = 42, tokens: Column | None = None) -> DataFrame:
    """The rows of ``docs``, repeated (or left out) so that the tokens of their
    ``source`` values follow the tempered shares.

    ``token_budget`` is the size of the whole mix; by default the smallest that
    reads every document at least once. ``tokens`` measures a row, by default its
    words. Two columns are added, replacing any of these names: ``mix_epoch`` (the
    pass over its source, from 0) and ``mix_order`` (sorting by epoch and order
    gives each epoch's block permutation). Rows of a null source form a source; a source without tokens is read once.
    A last epoch ends with the block in which its budget runs out, so a source
    exceeds its budget by less than one of its ``blocks``.
    """
    measured = F.size(words_of(F.coalesce(docs["text"], F.lit("")))) if tokens is None else tokens
    block = F.pmod(F.xxhash64(docs["doc_id"], docs["text"], F.lit(seed)), F.lit(blocks)).alias("block")
    sizes = staged(docs.select(docs["source"], block, measured.cast("bigint").alias("tokens"))
                   .groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "mix-blocks")
    totals = sizes.groupBy("source").agg(F.sum("tokens").alias("total"))
    everything = totals.agg(F.sum("total")).first()[0] or 0
    shares = staged(totals.withColumn("share", F.col("total") / F.lit(max(everything, 1))), "mix-shares")
    filled = shares.where("total > 0")
    power = find_power(filled, max_repeats, min_entropy) if everything else 1.0
    norm, high = filled.agg(F.sum(F.pow("share", F.lit(power))), F.max("share")).first()
    scale = 1.0 if not everything else token_budget / everything / norm if token_budget else high ** (1 - power)
    # Times each source is read; rounding must not cut a document from a source read exactly once.
    epochs = F.when(F.col("total") > 0, F.round(F.lit(scale) * F.pow("share", F.lit(power - 1)), 9)).otherwise(F.lit(1.0))
    plan = shares.select("source", "total", F.floor(epochs).alias("whole"), (epochs - F.floor(epochs)).alias("part"))

    def order(epoch):
        return F.xxhash64(F.lit(seed), epoch.cast("bigint"), F.col("block").cast("bigint"))

    # The last epoch takes blocks in their order until the tokens before a block reach the budget.
    before = F.coalesce(F.sum("tokens").over(
        Window.partitionBy("source").orderBy("order", "block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = (sizes.join(plan, sizes["source"].eqNullSafe(plan["source"])).drop(plan["source"])
            .withColumn("order", order(F.col("whole"))).withColumn("before", before)
            .where(F.col("before") < F.col("part") * F.col("total")).groupBy("source").agg(F.max("order").alias("until")))
    plan = staged(plan.join(ends, plan["source"].eqNullSafe(ends["source"]), "left").select(
        plan["source"].alias("of_source"), "whole", "until"), "mix-plan")
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    kept = [c for c in docs.columns if c not in ("mix_epoch", "mix_order")]
    rows = docs.select(F.struct(*[docs[c] for c in kept]).alias("doc"), docs["source"].alias("source"), block)
    rows = rows.join(plan, rows["source"].eqNullSafe(plan["of_source"]))
    times = (F.col("whole") + F.when(order(F.col("whole")) <= F.col("until"), 1).otherwise(0)).cast("int")
    return (rows.where(times > 0).select("doc", "block", F.explode(F.sequence(F.lit(0), times - 1)).alias("mix_epoch"))
            .select("doc.*", "mix_epoch", order(F.col("mix_epoch")).alias("mix_order")))
