"""Select a tree size by cost-complexity pruning and cross-validation (Breiman et al., 1984).

Spark fits one tree on the full training set and one per fold, and counts the held-out rows in each
leaf. Pruning then runs on the driver using only the per-node counts.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, pmod

from claimspan.functions.measures import seeded_hash
from claimspan.models.training import TrainingSet
from claimspan.models.tree import Node, Tree
from claimspan.runtime import run_concurrently, create_small_dataframe
from claimspan.study import SEED

FOLDS = 10
UNPRUNED_DEPTH = 7
SIZE_SCHEMA = (
    "n_splits int, complexity double, train_error double, relative_error double, cv_error double,"
    " cv_std_error double, features_used array<string>, is_chosen boolean"
)


@dataclass(frozen=True)
class Subtree:
    """The internal nodes and leaves of a pruned tree."""

    splits: tuple[Node, ...]
    leaves: tuple[Node, ...]

    @property
    def errors(self) -> int:
        """The number of training rows misclassified when each leaf predicts its majority class."""
        return sum(
            min(n.node_positives, n.node_rows - n.node_positives) for n in self.leaves
        )


def prune(
    nodes: Mapping[int, Node], alpha: float | Fraction, root_id: int = 0
) -> Subtree:
    """Return the smallest subtree that minimises errors plus a penalty of ``alpha`` per split."""
    node = nodes[root_id]
    leaf = Subtree((), (node,))
    if not node.children:
        return leaf
    left, right = (prune(nodes, alpha, child) for child in node.children)
    branch = Subtree((node, *left.splits, *right.splits), left.leaves + right.leaves)
    return branch if leaf.errors - branch.errors > alpha * len(branch.splits) else leaf


def compute_pruning_path(nodes: Mapping[int, Node]) -> list[tuple[Fraction, Subtree]]:
    """Return each optimal subtree, largest first, with the lowest alpha at which it is optimal."""
    alpha = Fraction(0)
    pruning_path = [(alpha, prune(nodes, alpha))]
    while splits := pruning_path[-1][1].splits:
        branches = [
            (Subtree((), (node,)), prune(nodes, alpha, node.node_id)) for node in splits
        ]
        alpha = min(
            Fraction(leaf.errors - branch.errors, len(branch.splits))
            for leaf, branch in branches
        )
        pruning_path.append((alpha, prune(nodes, alpha)))
    return pruning_path


@dataclass(frozen=True)
class Fold:
    """A tree fitted with one fold held out, and that fold's row and positive counts per leaf."""

    nodes: Mapping[int, Node]
    held_out: Mapping[int, tuple[int, int]]

    @classmethod
    def fit(
        cls, training: TrainingSet, fold: int, size: int, seed: int, depth: int
    ) -> "Fold":
        """Fit a tree on the other folds and score the ``size`` held-out rows of this fold."""
        in_fold = col("_fold") == fold
        train_set = replace(
            training, rows=training.rows.filter(~in_fold), size=training.size - size
        )
        tree = Tree.fit(train_set, seed, depth)
        by_leaf = tree.score(training.rows.filter(in_fold)).groupBy("leaf_id")
        leaf_counts = by_leaf.agg(count("*"), count_if(col("label") == 1)).collect()
        return cls(
            tree.nodes,
            {leaf: (total, positives) for leaf, total, positives in leaf_counts},
        )

    def errors(self, alpha_per_row: float) -> int:
        """Count the misclassified held-out rows after pruning with the given per-row penalty."""
        errors = 0
        for leaf in prune(self.nodes, alpha_per_row * self.nodes[0].node_rows).leaves:
            total, positives = self._held_out_below(leaf)
            errors += (
                total - positives
                if 2 * leaf.node_positives > leaf.node_rows
                else positives
            )
        return errors

    def _held_out_below(self, node: Node) -> tuple[int, int]:
        if not node.children:
            return self.held_out.get(node.node_id, (0, 0))
        left, right = (
            self._held_out_below(self.nodes[child]) for child in node.children
        )
        return left[0] + right[0], left[1] + right[1]


def cross_validate_tree_sizes(
    training: TrainingSet,
    folds: int = FOLDS,
    seed: int = SEED,
    depth: int = UNPRUNED_DEPTH,
) -> DataFrame:
    """Return the training and cross-validation error for each tree size on the pruning path.

    ``is_chosen`` marks the smallest tree within one standard error of the lowest ``cv_error``.
    """
    spark = training.rows.sparkSession
    row_count = training.size
    fold_col = pmod(seeded_hash(seed, "ssn_id"), lit(folds))
    cv_set = replace(training, rows=training.rows.withColumn("_fold", fold_col))
    fold_sizes = cv_set.rows.groupBy("_fold").count().collect()
    if len(fold_sizes) < 2:
        raise ValueError("cross-validation needs training rows in at least two folds")
    full_tree, *fitted_folds = run_concurrently(
        spark,
        [partial(Tree.fit, training, seed, depth)]
        + [
            partial(Fold.fit, cv_set, fold, size, seed, depth)
            for fold, size in fold_sizes
        ],
    )

    pruning_path = compute_pruning_path(full_tree.nodes)
    root_errors = pruning_path[-1][1].errors
    alphas = [alpha for alpha, _ in pruning_path]
    cv_alphas = [
        *(math.sqrt(low * high) for low, high in zip(alphas, alphas[1:])),
        math.inf,
    ]
    records = []
    for (alpha, subtree), cv_alpha in reversed(list(zip(pruning_path, cv_alphas))):
        cv_error = (
            sum(fold.errors(cv_alpha / row_count) for fold in fitted_folds) / row_count
        )
        records.append(
            {
                "n_splits": len(subtree.splits),
                "complexity": float(alpha / root_errors) if root_errors else None,
                "train_error": subtree.errors / row_count,
                "relative_error": subtree.errors / root_errors if root_errors else None,
                "cv_error": cv_error,
                "cv_std_error": math.sqrt(cv_error * (1 - cv_error) / row_count),
                "features_used": sorted(
                    {node.split_feature for node in subtree.splits}
                ),
            }
        )
    best = min(records, key=lambda record: record["cv_error"])
    chosen = next(
        r for r in records if r["cv_error"] <= best["cv_error"] + best["cv_std_error"]
    )
    return create_small_dataframe(
        spark, [{**r, "is_chosen": r is chosen} for r in records], SIZE_SCHEMA
    )
