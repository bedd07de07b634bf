"""Quality filtering based on tokeniser fertility.

Public vocabularies are trained on clean text, so low-quality text yields more tokens, more byte fallbacks or lower
token entropy. Typical values depend on language, script and, for entropy, document length. Each document is
therefore checked against a tolerance band around its peer group's median, and against fixed per-script limits that
still work when most of the group is low quality. Texts are deduplicated so that copies cannot skew the bands.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    percentile,
    size,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm.quality.measures import QUALITY_METRICS, quality_metrics
from ledgerloom.llm.support.frames import Carried, materialize
from ledgerloom.plans.skew import lookup_join

# Per-script limits for prose: (minimum characters per token, maximum fraction of fallback tokens).
SCRIPT_LIMITS = {
    "Latin": (1.2, 0.35),
    "Cyrillic": (1.0, 0.35),
    "Han": (0.45, 0.8),
    "Hangul": (0.4, 0.8),
}
OTHER_SCRIPT_LIMITS = (0.2, 1.0)
MAX_CHARS_PER_TOKEN = 8.0
MIN_TOKEN_ENTROPY = 3.0

BANDED_METRICS = ("chars_per_token", "fallback_share", "token_entropy")
# The interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349


@dataclass(frozen=True)
class QualityPolicy:
    """Thresholds for the quality filter.

    A metric's tolerance is `deviations` robust standard deviations from the median, clamped between its margin and
    `max_margins` times its margin. The floor stops small or very uniform groups from rejecting normal text. The cap
    stops low-quality text that makes up a quarter of a group, as near duplicates can, from widening the band enough
    to pass. `chars_margin` is a fraction of the median, and `entropy_margin` is in bits.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    deviations: float = 4.0
    chars_margin: float = 0.25
    fallback_margin: float = 0.1
    entropy_margin: float = 0.4
    max_margins: float = 1.25


def assess_quality(
    docs: DataFrame,
    vocabulary_paths: Sequence[str],
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """Return `doc_id`, the `QUALITY_METRICS`, `base_failed`, `outside` (out-of-range metrics) and `kept` per row.

    A text fails the base rules if it is too short (including null or empty) or too repetitive. It is kept if it
    passes them and all metrics are in range. A null `lang` is treated as a separate language. Duplicate texts within
    a language count once towards the bands and get the same result. IDs do not affect the result, and other columns
    are ignored. Empty input produces empty output.
    """
    assessed_df = _apply_quality_rules(
        _add_quality_metrics(
            docs.select("doc_id", "lang", "text"), vocabulary_paths
        ).drop("text"),
        policy,
    )
    return assessed_df.select(
        "doc_id", *QUALITY_METRICS, "base_failed", "outside", "kept"
    )


def drop_low_quality(
    docs: DataFrame,
    vocabulary_paths: Sequence[str],
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all their columns. The text is never shuffled."""
    carried = Carried.of(docs, "text", "lang")
    assessed_df = _apply_quality_rules(
        _add_quality_metrics(carried.rows, vocabulary_paths), policy
    )
    return carried.restore(assessed_df.filter("kept"))


def _add_quality_metrics(docs: DataFrame, vocabulary_paths: Sequence[str]) -> DataFrame:
    return docs.withColumns(
        {
            "text_hash": xxhash64("text"),
            "measures": quality_metrics("text", vocabulary_paths),
        }
    )


def _apply_quality_rules(metrics_df: DataFrame, policy: QualityPolicy) -> DataFrame:
    too_repetitive = 100 * col("n_repeat_words") > policy.max_repeat_percent * col(
        "n_words"
    )
    length_bucket = floor(2 * log2(col("n_tokens") + 1)).alias("length")
    flagged_df = (
        materialize(metrics_df)
        .rows.select("*", "measures.*")
        .withColumn("base_failed", (col("n_words") < policy.min_words) | too_repetitive)
        .withColumn("peers", struct("lang", "script", length_bucket))
    )
    joined_df = lookup_join(
        flagged_df,
        materialize(_compute_quartiles(flagged_df.filter(~col("base_failed")))),
        ["peers"],
        "left",
    )
    outlier_metrics = array_compact(
        array(
            *[
                when(condition, metric)
                for metric, condition in _outlier_conditions(policy).items()
            ]
        )
    )
    return joined_df.withColumns(
        {
            "outside": outlier_metrics,
            "kept": ~col("base_failed") & (size(outlier_metrics) == 0),
        }
    )


def _compute_quartiles(df: DataFrame) -> DataFrame:
    """Compute exact quartiles over the distinct texts in each peer group.

    Rounding limits the aggregation state to a few hundred distinct values per group.
    """
    quartiles = [
        percentile(F.round(metric, 2), [0.25, 0.5, 0.75]).alias(metric)
        for metric in BANDED_METRICS
    ]
    deduplicated_df = df.select("peers", "text_hash", *BANDED_METRICS).dropDuplicates(
        ["peers", "text_hash"]
    )
    return deduplicated_df.groupBy("peers").agg(struct(*quartiles).alias("quartiles"))


def _outlier_conditions(policy: QualityPolicy) -> dict[str, Column]:
    """Build the outlier condition for each metric.

    Peer group bounds are one-sided, so they never reject a text for tokenising better than its peers.
    """

    def median(metric: str) -> Column:
        return col("quartiles")[metric][1]

    def tolerance(metric: str, margin: Column | float) -> Column:
        robust_stddev = (
            col("quartiles")[metric][2] - col("quartiles")[metric][0]
        ) / IQR_PER_STDDEV
        return least(
            greatest(policy.deviations * robust_stddev, lit(margin)),
            policy.max_margins * lit(margin),
        )

    script_cases = [
        when(col("script") == script, lit(list(bounds)))
        for script, bounds in SCRIPT_LIMITS.items()
    ]
    limits, (chars_col, fallback_col, entropy_col) = (
        coalesce(*script_cases, lit(list(OTHER_SCRIPT_LIMITS))),
        BANDED_METRICS,
    )
    min_chars = greatest(
        limits[0],
        median(chars_col)
        - tolerance(chars_col, policy.chars_margin * median(chars_col)),
    )
    max_fallback = least(
        limits[1],
        median(fallback_col) + tolerance(fallback_col, policy.fallback_margin),
    )
    min_entropy = greatest(
        lit(MIN_TOKEN_ENTROPY),
        median(entropy_col) - tolerance(entropy_col, policy.entropy_margin),
    )
    return {
        chars_col: ~col(chars_col).between(min_chars, MAX_CHARS_PER_TOKEN),
        fallback_col: col(fallback_col) > max_fallback,
        entropy_col: col(entropy_col) < min_entropy,
    }
