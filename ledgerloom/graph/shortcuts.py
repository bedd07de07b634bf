"""Shortcut edges that let a traversal cross a long chain of accounts in a logarithmic number of hops."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    col,
    count,
    size,
    when,
)

from ledgerloom.plans.scratch import save
from ledgerloom.plans.skew import salted_join

CombineLegs = Callable[[Column, Column], Column]


def add_shortcut_edges(edges: DataFrame, join_legs: CombineLegs) -> DataFrame:
    """Return `edges` (`src`, `dst`, `leg`) plus shortcuts over non-branching paths of 2, 4, 8, ... edges.

    Pointer doubling extends each edge backwards for as long as it has a single predecessor. `join_legs` combines
    the `leg` values of two consecutive paths, or returns null if one cannot follow the other. Every shortcut
    represents a real path, so traversal results are unchanged.
    """
    materialized = save(edges)
    predecessors = (
        materialized.rows.groupBy("dst")
        .agg(
            count("*").alias("feeders"),
            array_distinct(array(F.min("src"), F.max("src"))).alias("senders"),
        )
        .filter(col("feeders") == size("senders"))
        .select(col("dst").alias("src"), "senders")
    )
    other_senders = array_except("senders", array("dst"))
    paths = salted_join(
        materialized.rows, predecessors, ["src"], "left", materialized.count
    ).select(
        when(array_size(other_senders) == 1, other_senders[0]).alias("before"),
        "src",
        col("src").alias("last"),
        "dst",
        "leg",
    )
    current_paths = save(paths)
    all_edges = materialized.rows
    for _ in range(materialized.count.bit_length()):
        preceding_paths = current_paths.rows.toDF(
            "earlier_before", "earlier_src", "before", "src", "earlier_leg"
        )
        extendable_paths = current_paths.rows.filter(col("before").isNotNull())
        doubled_paths = salted_join(
            extendable_paths,
            preceding_paths,
            ["before", "src"],
            fact_count=current_paths.count,
        ).select(
            "earlier_before",
            "earlier_src",
            "last",
            "dst",
            join_legs(col("earlier_leg"), col("leg")),
        )
        current_paths = save(
            doubled_paths.toDF(*paths.columns).filter(
                col("leg").isNotNull() & (col("src") != col("dst"))
            )
        )
        if not current_paths.count:
            break
        all_edges = all_edges.unionByName(
            current_paths.rows.select("src", "dst", "leg")
        )
    return all_edges
