"""Jaccard similarity self-join of accounts on their sets of receivers."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from ledgerloom.functions.measures import all_not_null
from ledgerloom.graph.edges import ENDPOINT_COLUMNS
from ledgerloom.plans.scratch import MaterializedTable, save
from ledgerloom.plans.skew import HotKeys, get_rows_per_salt, salted_join

# Receivers are sorted by `grade`: four buckets per doubling of frequency, each split into 256 slices by name hash.
BUCKETS_PER_DOUBLING = 4
SLICES_PER_BUCKET = 256
# Senders with more receivers than this would generate too many pairs, so they use single-receiver signatures.
PAIRED_RECEIVERS = 40
# Number of sender-pair comparisons that cost about as much as shuffling one row.
COMPARISONS_PER_ROW = 100


def find_similar_accounts(
    txn: DataFrame, min_similarity: float = 0.6, min_receivers: int = 5
) -> DataFrame:
    """Return sender pairs with at least `min_receivers` receivers each and a Jaccard index >= `min_similarity`.

    The search is exact and uses prefix filtering (Xiao et al., 2008). With receivers sorted by ascending frequency,
    two similar senders must share two receivers in their prefixes. Candidates are generated only from such pairs,
    so sharing a very popular merchant or a single receiver is not enough. Each candidate is then verified in full.
    """
    threshold = Fraction(str(min_similarity))
    edges = save(
        txn.filter(all_not_null(*ENDPOINT_COLUMNS))
        .select(*ENDPOINT_COLUMNS)
        .distinct()
        .toDF("sender", "receiver")
    )
    signatures = save(build_prefix_signatures(edges, threshold, min_receivers)).rows
    pair_counts = signatures.groupBy("signature").agg(
        (count("*") * count_if("indexed")).alias("pairs")
    )
    hot_keys = HotKeys.of_loads(
        pair_counts,
        ["signature"],
        col("pairs") / COMPARISONS_PER_ROW / get_rows_per_salt(txn.sparkSession),
    )

    def build_join_side(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            "signature", struct("size", "sender", "remaining", "bitmap").alias(name)
        )

    small = col("small")
    large = col("large")
    size = col("size")
    # The Hamming distance between the bitmaps is a lower bound on the number of receivers that are not shared.
    hamming_distance = bit_count(small["bitmap"].bitwiseXOR(large["bitmap"]))
    max_overlap = least(
        small["remaining"],
        large["remaining"],
        floor((small["size"] + large["size"] - hamming_distance) / 2),
    )
    candidates = (
        hot_keys.join(
            build_join_side(signatures, "large"),
            build_join_side(signatures.filter("indexed"), "small"),
        )
        .filter(
            (small < large)
            & _meets_jaccard_threshold(
                threshold, max_overlap, small["size"], large["size"]
            )
        )
        .select(small["sender"], small["size"], large["sender"], large["size"])
        .toDF("sender", "size", "partner", "partner_size")
        .distinct()
    )
    overlap = col("shared_receivers")
    return (
        HotKeys.find(edges.rows, ["sender"], edges.count)
        .join(edges.rows, candidates)
        .join(edges.rows.toDF("partner", "receiver"), ["partner", "receiver"])
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared_receivers"))
        .filter(_meets_jaccard_threshold(threshold, overlap, size, col("partner_size")))
        .select(
            least("sender", "partner").alias("account_a"),
            greatest("sender", "partner").alias("account_b"),
            overlap,
            (overlap / (size + col("partner_size") - overlap)).alias("similarity"),
        )
    )


def build_prefix_signatures(
    edges: MaterializedTable, threshold: Fraction, min_receivers: int
) -> DataFrame:
    """Return each `signature` a sender uses to probe for smaller sets, and whether it is `indexed` for larger ones.

    `remaining` is an upper bound on two senders' overlap if the signature holds their first common receivers.
    """
    size = col("size")
    remaining = col("remaining")
    max_paired_size = PAIRED_RECEIVERS if threshold * min_receivers > 1 else 0
    in_probe_prefix = _meets_jaccard_threshold(
        threshold, remaining, size, greatest(remaining, lit(min_receivers))
    )
    in_index_prefix = _meets_jaccard_threshold(threshold, remaining, size, size)
    ranked_edges = save(_add_prefix_position(edges).filter(size >= min_receivers)).rows
    columns = ["sender", "size", "bitmap", "remaining"]
    single_signatures = ranked_edges.filter(
        (size > max_paired_size) & in_probe_prefix
    ).select(*columns, xxhash64("receiver"), in_index_prefix)
    pair_signatures = (
        ranked_edges.filter(size <= max_paired_size // threshold)
        .groupBy("sender", "size", "bitmap")
        .agg(
            sort_array(collect_list(struct("grade", "receiver")))["receiver"].alias(
                "receivers"
            )
        )
        .select("*", posexplode("receivers").alias("earlier", "second"))
        .withColumn("remaining", size - col("earlier") + 1)
        .filter(in_probe_prefix)
        .withColumn("first", explode(F.slice("receivers", 1, col("earlier"))))
        .select(
            *columns,
            xxhash64("first", "second"),
            in_index_prefix & (size <= max_paired_size)
        )
    )
    return single_signatures.union(pair_signatures).toDF(
        *columns, "signature", "indexed"
    )


def _meets_jaccard_threshold(
    threshold: Fraction, overlap: Column, size: Column, other_size: Column
) -> Column:
    """Check overlap / union >= threshold using integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _add_prefix_position(edges: MaterializedTable) -> DataFrame:
    """Add the sender's `size` and `bitmap`, and the number of its receivers `remaining` from this position onward.

    Positions are computed per grade rather than per receiver. This can only overestimate `remaining`, and it
    bounds the number of rows in each sender's window partition regardless of its receiver count.
    """
    receiver_counts = edges.rows.groupBy("receiver").count()
    sort_key = floor(log2("count") * BUCKETS_PER_DOUBLING) * SLICES_PER_BUCKET + pmod(
        F.hash("receiver"), SLICES_PER_BUCKET
    )
    receiver_sort_keys = receiver_counts.select("receiver", sort_key.alias("grade"))
    keyed_edges = save(
        salted_join(
            edges.rows, receiver_sort_keys, ["receiver"], fact_count=edges.count
        )
    ).rows
    sender_window = Window.partitionBy("sender")
    positions = (
        keyed_edges.groupBy("sender", "grade")
        .agg(
            count("*").alias("receivers"),
            expr("bit_xor(1L << int(xxhash64(receiver) & 63))").alias("bits"),
        )
        .select(
            "sender",
            "grade",
            F.sum("receivers")
            .over(sender_window.orderBy(desc("grade")))
            .alias("remaining"),
            F.sum("receivers").over(sender_window).alias("size"),
            bit_xor("bits").over(sender_window).alias("bitmap"),
        )
    )
    return keyed_edges.join(positions, ["sender", "grade"])
