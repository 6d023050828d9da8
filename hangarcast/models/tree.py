"""A decision tree that scores rows with a single nested ``CASE`` expression.

Scoring needs no join, feature vector or Python worker, and works in batch and streaming queries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarcast.functions.classes import RISK_THRESHOLD, predicted_label
from hangarcast.operators.samples import has_all_features
from hangarcast.schemas import MAINTENANCE, NON_MAINTENANCE


@dataclass(frozen=True)
class Tree:
    """A node and its subtree. Rows go left if their feature value is at most the threshold."""

    node_id: int
    n_nonmaintenance: float
    n_maintenance: float
    feature: str | None = None
    threshold: float | None = None
    left: Tree | None = None
    right: Tree | None = None

    @property
    def is_leaf(self) -> bool:
        return self.left is None

    @property
    def n_rows(self) -> float:
        return self.n_nonmaintenance + self.n_maintenance

    @property
    def risk(self) -> Fraction:
        """The exact fraction of training rows at this node that are labelled Maintenance."""
        return Fraction(self.n_maintenance) / Fraction(self.n_rows)

    @property
    def prediction(self) -> str:
        return MAINTENANCE if self.risk > RISK_THRESHOLD else NON_MAINTENANCE

    def paths(self, ancestors: tuple[Tree, ...] = ()) -> Iterator[tuple[Tree, ...]]:
        """Yield the path from the root to each node, in preorder."""
        path = (*ancestors, self)
        yield path
        if not self.is_leaf:
            yield from self.left.paths(path)
            yield from self.right.paths(path)

    def nodes(self) -> list[Tree]:
        return [path[-1] for path in self.paths()]

    def leaves(self) -> list[Tree]:
        return [node for node in self.nodes() if node.is_leaf]

    def leaf_paths(self) -> list[tuple[Tree, ...]]:
        return [path for path in self.paths() if path[-1].is_leaf]

    def importances(self) -> dict[str, float]:
        """Return each split feature's normalized Gini impurity decrease, weighted by row count."""

        def weighted_impurity(node: Tree) -> float:
            return 2 * node.n_nonmaintenance * node.n_maintenance / node.n_rows

        gains = Counter()
        for node in self.nodes():
            if not node.is_leaf:
                child_impurity = weighted_impurity(node.left) + weighted_impurity(
                    node.right
                )
                gains[node.feature] += max(0, weighted_impurity(node) - child_impurity)
        return {
            feature: gain / gains.total() for feature, gain in gains.items() if gain
        }

    def cut(self, depth: int) -> Tree:
        """Return this tree pruned so that nodes at ``depth`` become leaves."""
        if self.is_leaf or depth == 0:
            return Tree(self.node_id, self.n_nonmaintenance, self.n_maintenance)
        return replace(
            self, left=self.left.cut(depth - 1), right=self.right.cut(depth - 1)
        )

    def with_thresholds(self, convert: Callable[[str, float], float]) -> Tree:
        """Return this tree with each threshold replaced by ``convert(feature, threshold)``."""
        if self.is_leaf:
            return self
        return replace(
            self,
            threshold=convert(self.feature, self.threshold),
            left=self.left.with_thresholds(convert),
            right=self.right.with_thresholds(convert),
        )

    def leaf_column(self) -> Column:
        """Return the ``node_id`` of the leaf that each row reaches."""
        return F.expr(self._case(lambda leaf: f"{leaf.node_id}L"))

    def risk_column(self) -> Column:
        return F.expr(self._case(_leaf_risk_sql))

    def prediction_column(self) -> Column:
        return F.expr(self._case(lambda leaf: f"'{leaf.prediction}'"))

    def reachable_risks(self) -> Column:
        """Return the risks of all reachable leaves, following both branches at null features."""

        def branch_sql(node: Tree, child: Tree) -> str:
            return (
                f"({node._test()}) IS NOT {'FALSE' if child is node.left else 'TRUE'}"
            )

        risks = (
            f"if({' AND '.join(['true', *map(branch_sql, path, path[1:])])}, {_leaf_risk_sql(path[-1])}, NULL)"
            for path in self.leaf_paths()
        )
        return F.array_compact(F.expr(f"array({', '.join(risks)})"))

    def expected_risk(self) -> Column:
        """Return the risk, weighting both branches by training row count at null features."""

        def risk_sql(node: Tree) -> str:
            if node.is_leaf:
                return _leaf_risk_sql(node)
            left_fraction = node.left.n_rows / (node.left.n_rows + node.right.n_rows)
            p_left = f"coalesce(double({node._test()}), {left_fraction!r}D)"
            return f"({p_left} * {risk_sql(node.left)} + (1 - {p_left}) * {risk_sql(node.right)})"

        return F.expr(risk_sql(self))

    def _test(self) -> str:
        return f"`{self.feature}` <= {self.threshold!r}D"

    def _case(self, leaf_to_sql: Callable[[Tree], str]) -> str:
        """Build the ``CASE`` SQL. One string is much faster to build than a Column per node."""
        if self.is_leaf:
            return leaf_to_sql(self)
        left = self.left._case(leaf_to_sql)
        right = self.right._case(leaf_to_sql)
        if left == right:
            return left
        return f"CASE WHEN {self._test()} THEN {left} ELSE {right} END"


def _leaf_risk_sql(leaf: Tree) -> str:
    return f"{float(leaf.risk)!r}D"


def score(df: DataFrame, tree: Tree | None) -> DataFrame:
    """Add ``risk`` and ``prediction``. Both are null if ``tree`` is None or a feature is null."""
    risk = (
        F.when(has_all_features(), tree.risk_column())
        if tree
        else F.lit(None).cast("double")
    )
    return df.withColumn("risk", risk).withColumn(
        "prediction", predicted_label(F.col("risk"))
    )


def predict_with_tree(tree: Tree | None) -> Column:
    """Return the predicted label, or null if ``tree`` is None. Assumes non-null features."""
    return tree.prediction_column() if tree else F.lit(None).cast("string")


def unpivot_by_model(
    df: DataFrame, model_outputs: Mapping[str, Column], value_col: str
) -> DataFrame:
    """Expand each row to one row per model, with ``model_name`` and its output in ``value_col``."""
    output_structs = [
        F.struct(F.lit(model_name).alias("model_name"), output.alias(value_col))
        for model_name, output in model_outputs.items()
    ]
    return df.select("*", F.inline(F.array(*output_structs)))
