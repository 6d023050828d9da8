"""Save and load decision trees.

Trees are saved as node tables with the ``stored_tree`` schema, so a newly trained tree can be used
as input to any report. Trees saved in MLlib's native format can also be loaded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hangarcast.literals import collect_if_small, create_literal_df
from hangarcast.models.tree import Tree
from hangarcast.paths import HadoopPath
from hangarcast.schemas import FEATURES, TABLE_SCHEMAS

CURRENT_MODEL = "current"

# Trees are embedded in query plans and broadcast, so their size is checked on load.
MAX_NODES = 4096

# The columns read from the ``data`` folder of a saved MLlib decision tree.
MLLIB_NODE_SCHEMA = """
    id int, impurityStats array<double>, leftChild int, rightChild int,
    split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>
"""


def save_tree(spark: SparkSession, tree: Tree, folder: str) -> None:
    """Write a tree to a new folder as Parquet, with the model name ``current``."""
    nodes = [_node_row(path[-1], depth=len(path) - 1) for path in tree.paths()]
    create_literal_df(spark, nodes, TABLE_SCHEMAS["stored_tree"]).coalesce(
        1
    ).write.parquet(folder)


def load_tree(spark: SparkSession, folder: str) -> Tree:
    """Load a tree from a folder written by ``save_tree`` or by MLlib."""
    if (HadoopPath(spark, folder) / "metadata").exists():
        return load_mllib_tree(spark, folder)
    return load_tree_from_table(
        spark.read.schema(TABLE_SCHEMAS["stored_tree"]).parquet(folder)
    )


def load_trees_from_table(nodes: DataFrame) -> dict[str, Tree]:
    """Load all trees from a node table, keyed by model name."""
    rows = {(row.model_name, row.node_id): row for row in _collect_nodes(nodes)}

    def build_subtree(row: Row) -> Tree:
        node_fields = row.node_id, row.n_nonmaintenance, row.n_maintenance
        if row.is_leaf:
            return Tree(*node_fields)
        children = [
            rows.get((row.model_name, child)) for child in (row.left_id, row.right_id)
        ]
        if any(
            child is None or child.node_depth != row.node_depth + 1
            for child in children
        ):
            raise ValueError(f"node {row.node_id} lacks a child on the next level")
        if row.feature not in FEATURES:
            raise ValueError(
                f"node {row.node_id} tests the unknown feature {row.feature!r}"
            )
        return Tree(
            *node_fields, row.feature, row.threshold, *map(build_subtree, children)
        )

    trees = {
        row.model_name: build_subtree(row)
        for row in rows.values()
        if row.node_depth == 0
    }
    if not trees:
        raise LookupError("the node table holds no such tree")
    return trees


def load_tree_from_table(nodes: DataFrame, model_name: str = CURRENT_MODEL) -> Tree:
    """Load the tree named ``model_name`` from a node table."""
    return load_trees_from_table(nodes.filter(F.col("model_name") == model_name))[
        model_name
    ]


def load_mllib_tree(
    spark: SparkSession, folder: str, features: Sequence[str] = FEATURES
) -> Tree:
    """Load a saved ``DecisionTreeClassificationModel`` trained on the given features.

    Nodes are renumbered so that the root has ID 1 and the children of node k have 2k and 2k + 1.
    """
    nodes = spark.read.schema(MLLIB_NODE_SCHEMA).parquet(f"{folder}/data")
    rows = {row.id: row for row in _collect_nodes(nodes)}

    def build_subtree(row: Row, node_id: int) -> Tree:
        # A model trained without Maintenance examples may have been saved with a single class.
        node_fields = node_id, *[*row.impurityStats, 0.0][:2]
        if row.leftChild < 0:
            return Tree(*node_fields)
        return Tree(
            *node_fields,
            feature=features[row.split.featureIndex],
            threshold=row.split.leftCategoriesOrThreshold[0],
            left=build_subtree(rows[row.leftChild], 2 * node_id),
            right=build_subtree(rows[row.rightChild], 2 * node_id + 1),
        )

    return build_subtree(rows[0], 1)


def _node_row(node: Tree, depth: int) -> tuple:
    """Serialize a node. A leaf gets a placeholder split and references itself as both children."""
    split = node.feature or "", node.threshold or 0.0
    child_ids = (node.left or node).node_id, (node.right or node).node_id
    class_counts = round(node.n_nonmaintenance), round(node.n_maintenance)
    return (
        node.node_id,
        CURRENT_MODEL,
        depth,
        node.is_leaf,
        *split,
        *child_ids,
        *class_counts,
    )


def _collect_nodes(nodes: DataFrame) -> list[Row]:
    rows = collect_if_small(nodes, MAX_NODES)
    if rows is None:
        raise ValueError(f"saved trees may have at most {MAX_NODES} nodes")
    return rows
