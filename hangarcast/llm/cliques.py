"""Clique detection in large groups of near-duplicates, without pairwise comparisons.

Near-duplicates cluster around a *core*, the tokens present in a majority of them. Two sets that
contain a and b of the core's c tokens share at least a + b - c. All sets within half the allowed
distance of the core therefore match each other and form a clique, whose edges are counted with a
single aggregation.

The bound holds for any core. A poorly chosen one only leaves more sets for pairwise comparison.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarcast.literals import create_literal_df
from hangarcast.operators.joins import salted_join
from hangarcast.sinks.scratch import materialize, temporary_table


def find_cliques(
    members: DataFrame, large_groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each clique member's ``set_id``, ``anchor`` (the clique's minimum id) and ``n_links``.

    ``members`` has one row per set and ``group``, with the set's ``tokens``, ``size`` and
    ``copies``. ``large_groups`` lists the groups to check, with their ``n_rows``. A set belongs to
    at most one clique, that of its largest group, and ``n_links`` excludes its own copies.
    """
    if large_groups.isEmpty():
        return create_literal_df(
            large_groups.sparkSession, [], "set_id long, anchor long, n_links long"
        )
    with (
        temporary_table(
            _assign_to_largest_group(members, large_groups), "crowds"
        ) as token_sets,
        temporary_table(
            _find_sets_near_core(token_sets, large_groups, threshold), "near-core"
        ) as near_core_sets,
    ):
        totals = near_core_sets.groupBy("group").agg(
            F.min("set_id").alias("anchor"), F.sum("copies").alias("n_docs")
        )
        cliques = salted_join(
            near_core_sets, totals, ["group"], "inner", large_groups
        ).select(
            "set_id", "anchor", (F.col("n_docs") - F.col("copies")).alias("n_links")
        )
        return materialize(cliques, "cliques")


def _assign_to_largest_group(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    member = F.struct("group", "n_rows", "size", "copies", "tokens")
    return (
        salted_join(members, large_groups, ["group"], "inner", large_groups)
        .groupBy("set_id")
        .agg(F.max_by(member, F.struct("n_rows", "group")).alias("member"))
        .select("set_id", "member.*")
    )


def _find_sets_near_core(
    token_sets: DataFrame, large_groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the sets within half the allowed distance of their group's core.

    Each core token occurs in a majority of sets, so a core is at most twice the average set size.
    """
    cores = (
        token_sets.select("group", "n_rows", F.explode("tokens").alias("token"))
        .groupBy("group", "n_rows", "token")
        .count()
        .filter("2 * count > n_rows")
        .groupBy("group")
        .agg(F.collect_list("token").alias("core"))
    )
    numerator = threshold.numerator
    denominator = threshold.numerator + threshold.denominator
    overlap = F.size(F.array_intersect("tokens", "core")).cast("long")
    return (
        salted_join(token_sets, cores, ["group"], "inner", large_groups)
        .filter(
            denominator * (2 * overlap - F.size("core"))
            >= 2 * numerator * F.col("size")
        )
        .select("group", "set_id", "copies")
    )
