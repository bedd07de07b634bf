"""Mixing sources to target weights by repeating and thinning their documents, with built-in functions only."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ledgerloom.llm.support.frames import Carried, row_hash, materialize
from ledgerloom.llm.support.words import word_count
from ledgerloom.plans.ordering import with_row_numbers
from ledgerloom.plans.skew import lookup_join


@dataclass(frozen=True)
class MixPolicy:
    """What the sources share, and how.

    `weights` maps sources to weights, with None for the null source and 0 for any that it leaves out. A sequence
    of weights is dealt out again and again over the sources in code point order, null last. `budget` is the size
    of the mix as a multiple of the corpus. No source is asked for more than `max_repeats` times its own size.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 4
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_repeats < 1:
            raise ValueError(
                "a mix needs weights and a budget of at least 0, and max_repeats of at least 1"
            )


def compute_source_targets(sized: DataFrame, mix: MixPolicy) -> DataFrame:
    """Per `source` of rows with a `size`: `source_size`, `weight`, `target` and the repetition `rate`.

    What a source cannot supply is shared among the others by weight, until none is above its limit. If all
    reach it, the mix stays below its budget. A source of size 0 has the target 0 and the rate 0.
    """
    totals = materialize(
        sized.groupBy("source").agg(
            coalesce(F.sum("size"), lit(0)).alias("source_size")
        )
    ).rows
    sources = _with_weights(totals, mix.weights).withColumn(
        "limit", col("source_size") * mix.max_repeats
    )
    target = least(
        col("limit").cast("double"),
        col("weight") * _solve_size_per_weight(sources, mix.budget),
    )
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.select(
        "source", "source_size", "weight", target.alias("target"), rate.alias("rate")
    )


def plan_mix(sized: DataFrame, mix: MixPolicy) -> DataFrame:
    """Add `source_size`, `target` and `copies` to rows with `doc_id`, `source` and a `size` in words or tokens.

    A document gets the whole part of its source's rate, and one more copy with a probability equal to the
    fraction. The draw is a hash of the seed and the id, so reruns and retried tasks agree, and repeated rows
    count and fare alike. Without an id, the whole row is hashed. Null is a source like any other, and a null
    size is 0. Columns named like the results are replaced. An empty table stays empty.
    """
    carried = Carried.of(sized, "doc_id", "source", "size")
    # Structs are equal when both hold null, which makes this a key that finds the null source.
    key = struct("source").alias("key")
    targets = materialize(
        compute_source_targets(carried.rows, mix).select(
            key, "source_size", "target", "rate"
        )
    )
    identity = coalesce(col("doc_id").cast("long"), row_hash(carried.rows.drop("size")))
    draw = shiftrightunsigned(xxhash64(lit(mix.seed), identity), 11) / 2.0**53
    copies = floor("rate") + (draw < col("rate") % 1).cast("long")
    planned = lookup_join(carried.rows.select("*", key), targets, ["key"]).withColumn(
        "copies", copies
    )
    return carried.restore(planned, "source_size", "target", "copies")


def mix_sources(docs: DataFrame, mix: MixPolicy) -> DataFrame:
    """Each document, with all its columns, as often as `plan_mix` says when sizes are counted in words.

    A null or wordless text has the size 0 and is repeated at its source's rate like any other.
    """
    carried = Carried.of(docs, "doc_id", "source", "text")
    planned = plan_mix(carried.rows.withColumn("size", word_count("text")), mix)
    copy = explode(array_repeat(lit(0), col("copies").cast("int")))
    return carried.restore(planned.withColumn("copy", copy))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        named = [
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*named, lit(0.0)))
    in_order = with_row_numbers(sources, asc_nulls_last("source")).rows
    cycle = lit([float(weight) for weight in weights])
    return in_order.withColumn(
        "weight", cycle[(col("row_no") % len(weights)).cast("int")]
    )


def _solve_size_per_weight(sources: DataFrame, budget: float) -> float:
    """Raise the level until no further source reaches its `limit`. Each step collects one number."""
    level = 0.0
    while True:
        is_full = col("weight") * level >= col("limit")
        left_over = budget * F.sum("source_size") - F.sum(
            when(is_full, col("limit")).otherwise(0)
        )
        raised = sources.agg(
            try_divide(left_over, F.sum(when(~is_full, col("weight"))))
        ).first()[0]
        if raised is None or raised <= level:
            return level
        level = raised
