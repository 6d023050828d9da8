"""Sample a weighted mixture of sources using only DataFrame operations.

Documents are grouped into a hierarchy, typically by domain, language and source. A token budget
is allocated top-down. If a node cannot fill its share, it is capped at its capacity and the
shortfall is redistributed to its siblings in proportion to their weights. The shortfall moves to
the parent's siblings only when all siblings are at capacity. Each leaf then samples its documents
epoch by epoch, in a different seeded order per epoch, until its budget is exhausted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangarcast.llm.frames import pack_columns, unpack_columns
from hangarcast.operators.running import compute_running_totals
from hangarcast.sinks.scratch import materialize, temporary_table

# Maximum leaves to broadcast, at three numeric values each. Larger tables use a shuffle join.
MAX_BROADCAST_LEAVES = 500_000

# Target documents per salt bucket in the shuffle join, to spread skewed leaves across tasks.
DOCS_PER_SALT = 100_000


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column identifying a document's node, and the node weights.

    Weights are relative to the siblings present in the data. Each key is either a node name or a
    tuple giving its full path from the top level; paths take precedence. Unlisted nodes, including
    null, use ``default``. A weight of 0 excludes the node's entire subtree.
    """

    name: Column | str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in [*self.weights.values(), self.default]
        ):
            raise ValueError("weights must be finite and not negative")

    def weight_of(self, path: Column) -> Column:
        """Return the weight of the node identified by ``path``."""
        by_name, by_path = [], []
        for key, weight in self.weights.items():
            entries, key = (
                (by_path, list(key)) if isinstance(key, tuple) else (by_name, key)
            )
            entries += [F.lit(key), F.lit(float(weight))]
        return F.coalesce(
            F.create_map(*by_path).cast("map<array<string>, double>")[path],
            F.create_map(*by_name).cast("map<string, double>")[F.element_at(path, -1)],
            F.lit(float(self.default)),
        )


def word_token_count() -> Column:
    """Estimate tokens without a tokenizer: the word count of ``text`` plus an end-of-text token."""
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long") + 1


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    tokens: Column,
    budget: int | None = None,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document for each zero-based ``epoch`` in which it is sampled.

    ``tokens`` is the document length. ``budget`` defaults to the total tokens of all documents not
    excluded by a zero weight. Each leaf is capped at ``max_epochs`` times its own token count, so
    a larger budget is not met. A leaf includes its last document if more than half of it fits,
    keeping it within half a document of its allocation. Document text is shuffled only when there
    are too many leaves to broadcast.

    Documents with a null or non-positive length are dropped. Rows in a leaf with the same
    ``doc_id``, including null, are kept or dropped together. The result is independent of
    partitioning. An existing ``epoch`` column is overwritten, and empty input gives empty output.
    """
    level_cols = [
        F.col(level.name) if isinstance(level.name, str) else level.name
        for level in levels
    ]
    path = F.array(*(level_col.cast("string") for level_col in level_cols))
    packed_df = pack_columns(
        docs,
        path=path,
        leaf=_hash_leaf_path(path),
        id=F.xxhash64("doc_id"),
        tokens=tokens.cast("long"),
    )
    sample_key = F.xxhash64(F.lit(seed), "epochs", "id")

    with temporary_table(
        packed_df.select("path", "leaf", "id", "tokens"), "lengths"
    ) as lengths_df:
        lengths_df = lengths_df.filter("tokens > 0")
        agg_exprs = F.sum("tokens").alias("supply"), F.count("*").alias("n_docs")
        with temporary_table(
            lengths_df.groupBy("path").agg(*agg_exprs), "supply"
        ) as supply_df:
            n_leaves, max_leaf_docs = supply_df.agg(
                F.count("*"), F.max("n_docs")
            ).first()
            plan_df = allocate_leaf_budgets(
                supply_df, levels, budget, max_epochs
            ).select(
                _hash_leaf_path(F.col("path")).alias("leaf"),
                "n_docs",
                F.expr("budget div supply").alias("epochs"),
                F.expr("budget % supply").alias("rest"),
            )
            plan_df = materialize(plan_df, "budgets")
        partial_epoch_df = _with_leaf_columns(lengths_df, plan_df, n_leaves).withColumn(
            "lot", sample_key
        )
        cutoffs_df = _find_partial_epoch_cutoffs(partial_epoch_df, max_leaf_docs or 0)
        plan_df = materialize(
            plan_df.drop("rest").join(cutoffs_df, "leaf", "left"), "mixture"
        )

    in_partial_epoch = F.coalesce(sample_key <= F.col("last_lot"), F.lit(False))
    sampled_df = (
        _with_leaf_columns(packed_df.filter("tokens > 0"), plan_df, n_leaves)
        .withColumn("n_reads", F.col("epochs") + in_partial_epoch.cast("int"))
        .filter("n_reads > 0")
        .withColumn("epoch", F.explode(F.expr("sequence(0, int(n_reads) - 1)")))
    )
    return unpack_columns(sampled_df, "epoch")


def allocate_leaf_budgets(
    supply_df: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | None,
    max_epochs: float,
) -> DataFrame:
    """Add a ``budget`` column for each leaf from its ``path`` and available tokens (``supply``)."""
    if not levels or max_epochs <= 0 or (budget or 0) < 0:
        raise ValueError(
            "a mixture needs a level, positive max_epochs and no negative budget"
        )
    for depth, level in enumerate(levels, 1):
        supply_df = supply_df.filter(level.weight_of(F.slice("path", 1, depth)) > 0)
    if budget is None:
        budget = supply_df.agg(F.sum("supply")).first()[0] or 0

    budgets_df = None
    for depth, level in enumerate(levels, 1):
        nodes_df = (
            supply_df.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg(F.sum(F.floor(F.col("supply") * max_epochs)).alias("capacity"))
            .withColumn("weight", level.weight_of(F.col("path")))
            .withColumn("parent", F.slice("path", 1, depth - 1))
        )
        if budgets_df is None:
            nodes_df = nodes_df.withColumn("to_share", F.lit(budget))
        else:
            nodes_df = nodes_df.join(budgets_df.toDF("parent", "to_share"), "parent")
        budgets_df = _allocate_sibling_budgets(nodes_df)
    return supply_df.join(budgets_df, "path")


def _allocate_sibling_budgets(nodes_df: DataFrame) -> DataFrame:
    """Allocate sibling budgets by weighted water-filling, with largest-remainder rounding.

    Siblings saturate in order of capacity / weight. Each one yields a candidate water level,
    assuming all earlier siblings are saturated. The maximum candidate is the actual level.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_window = sibling_window.orderBy(
        F.col("capacity") / F.col("weight"), "path"
    )
    preceding_capacity = F.sum("capacity").over(saturation_window) - F.col("capacity")
    reverse_window = sibling_window.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("path")
    )
    water_level = (F.col("to_share") - preceding_capacity) / F.sum("weight").over(
        reverse_window
    )
    exact_budget = F.least(
        "capacity", F.max("level").over(sibling_window) * F.col("weight")
    )
    has_capacity = F.col("whole") < F.col("capacity")
    remainder_window = sibling_window.orderBy(
        has_capacity.desc(), F.col("whole") - F.col("exact"), "path"
    )
    unallocated_tokens = F.col("to_share") - F.sum("whole").over(sibling_window)
    extra_token = (
        has_capacity & (F.row_number().over(remainder_window) <= unallocated_tokens)
    ).cast("int")
    return (
        nodes_df.withColumn("level", water_level)
        .withColumn("exact", exact_budget)
        .withColumn("whole", F.floor("exact"))
        .select("path", (F.col("whole") + extra_token).alias("budget"))
    )


def _find_partial_epoch_cutoffs(
    partial_epoch_df: DataFrame, max_leaf_docs: int
) -> DataFrame:
    """Return the largest sample key (``last_lot``) included in each leaf's final, partial epoch.

    Running totals for a leaf of n documents use about sqrt(n) buckets, so that no single task
    processes an entire leaf.
    """
    key_totals_df = partial_epoch_df.groupBy("leaf", "rest", "lot").agg(
        F.sum("tokens").alias("tokens")
    )
    bucket = F.shiftright("lot", 63 - max_leaf_docs.bit_length() // 2)
    running_totals_df = compute_running_totals(
        key_totals_df.withColumn("so_far", F.col("tokens")),
        ["leaf"],
        "lot",
        bucket,
        {"so_far": F.sum},
    )
    within_budget_df = running_totals_df.filter("2 * so_far - tokens < 2 * rest")
    return within_budget_df.groupBy("leaf").agg(F.max("lot").alias("last_lot"))


def _with_leaf_columns(
    rows: DataFrame, leaves_df: DataFrame, n_leaves: int
) -> DataFrame:
    if n_leaves <= MAX_BROADCAST_LEAVES:
        return rows.join(F.broadcast(leaves_df), "leaf")
    skewed_leaves_df = leaves_df.filter(F.col("n_docs") > DOCS_PER_SALT).orderBy(
        F.desc("n_docs"), "leaf"
    )
    salt_counts_df = F.broadcast(
        skewed_leaves_df.limit(MAX_BROADCAST_LEAVES).select(
            "leaf", F.ceil(F.col("n_docs") / DOCS_PER_SALT).alias("n_salts")
        )
    )
    n_salts = F.coalesce("n_salts", F.lit(1))
    rows = rows.join(salt_counts_df, "leaf", "left").withColumn(
        "salt", F.pmod("id", n_salts)
    )
    leaves_df = leaves_df.join(salt_counts_df, "leaf", "left")
    leaves_df = leaves_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return rows.drop("n_salts").join(leaves_df, ["leaf", "salt"])


def _hash_leaf_path(path: Column) -> Column:
    return F.xxhash64(F.to_json(path))
