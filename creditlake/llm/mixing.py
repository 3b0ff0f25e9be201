"""Sample a corpus to target mixture weights with hierarchical token budgets, using only DataFrame functions.

Documents are grouped into the leaves of a hierarchy such as domain, language, source. The token budget is
allocated top-down, with each node splitting its share among its children by weight. A child's share is capped
at its capacity, and the shortfall is redistributed to its siblings. A shortfall moves up a level only when the
whole subtree cannot cover it. Each leaf then samples its documents in seeded epochs until it reaches its budget.

The tree is stored as one row per node. Documents are ranked by key only, so their texts are not shuffled
as long as the leaf table is small enough to broadcast.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from creditlake.functions.columns import ColumnOrName, any_of, column, nested_literal
from creditlake.llm.rows import document_key, pack_row, unpacked
from creditlake.operators.joins import lookup
from creditlake.operators.ordering import with_running_total
from creditlake.storage import checkpoint_dataframe, materialise_as_parquet


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column that assigns documents to nodes, and the relative sibling weights.

    Weights are keyed by node name (`en`) or path (`web/en`), and the path takes precedence. Unlisted nodes,
    including the null node, use `default`. A weight of zero excludes the whole subtree.
    """

    node: ColumnOrName
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("weights must be finite and not negative")

    def weight(self, path: Column) -> Column:
        weight_map = nested_literal(dict(self.weights), "map<string, double>")
        by_path = weight_map[array_join(path, "/", "")]
        by_name = weight_map[element_at(path, -1)]
        return coalesce(by_path, by_name, lit(float(self.default)))


def word_count(text: ColumnOrName) -> Column:
    """Count words separated by ASCII whitespace, to approximate tokens without a tokenizer. Null counts as 0."""
    return zeroifnull(regexp_count(column(text), lit(r"\S+")))


def allocate_leaf_budgets(
    supply: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int,
    max_epochs: float,
) -> DataFrame:
    """Add an integer token `budget` to each leaf, given its `path` (an array of names) and token `supply`.

    Each budget is capped at `max_epochs` times the leaf's supply. The budgets sum to `total_tokens` or to the
    total capacity of the tree, whichever is smaller.
    """
    paths = [F.slice("path", 1, depth) for depth in range(1, len(levels) + 1)]
    is_excluded = any_of(level.weight(path) == 0 for level, path in zip(levels, paths))
    capacity = when(is_excluded, 0).otherwise(floor(col("supply") * max_epochs))

    budgets = None
    for depth, (level, path) in enumerate(zip(levels, paths)):
        nodes = (
            supply.groupBy(path.alias("path"))
            .agg(F.sum(capacity).alias("capacity"))
            .filter("capacity > 0")
        )
        nodes = nodes.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": level.weight(col("path"))}
        )
        if budgets is None:
            budgets = _allocate_child_budgets(
                nodes.withColumn("available", lit(total_tokens).cast("long"))
            )
        else:
            budgets = _allocate_child_budgets(
                nodes.join(budgets.toDF("parent", "available"), "parent")
            )
    return supply.join(budgets, "path", "left").fillna({"budget": 0})


def _allocate_child_budgets(nodes: DataFrame) -> DataFrame:
    """Split a parent's `available` budget by water-filling: each child gets `min(capacity, rate * weight)`.

    Siblings share one rate and saturate in order of capacity / weight. Each child's candidate rate assumes
    that only the preceding children are saturated, and the maximum candidate is the actual rate. Rounding is
    applied to cumulative sums so that no tokens are lost.
    """
    capacity = col("capacity")
    weight = col("weight")
    available = col("available")
    ordered_window = Window.partitionBy("parent").orderBy(capacity / weight, "path")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reverse_window = Window.partitionBy("parent").orderBy(
        (capacity / weight).desc(), desc("path")
    )
    parent_window = Window.partitionBy("parent")

    rate = (available - F.sum(capacity).over(cumulative_window) + capacity) / F.sum(
        weight
    ).over(reverse_window)
    is_saturated = col("dry")
    remaining = available - F.sum(when(is_saturated, capacity).otherwise(0)).over(
        parent_window
    )
    cumulative_share = F.round(
        remaining * try_divide("open_weight", F.max("open_weight").over(parent_window))
    ).cast("long")
    share = col("mark") - lag("mark", 1, 0).over(ordered_window)
    return (
        nodes.withColumn("proposal", rate)
        .withColumn("dry", capacity <= F.max("proposal").over(parent_window) * weight)
        .withColumn(
            "open_weight",
            F.sum(when(is_saturated, 0).otherwise(weight)).over(cumulative_window),
        )
        .withColumn("mark", cumulative_share)
        .select(
            "path",
            when(is_saturated, capacity)
            .otherwise(least(share, capacity))
            .alias("budget"),
        )
    )


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None = None,
    corpus_share: float = 1.0,
    max_epochs: float = 1.0,
    tokens: ColumnOrName | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per sampled document and `epoch` (zero-based), with its `n_tokens` and `leaf_budget`.

    The budget is `total_tokens` if set, otherwise `corpus_share` of the corpus token count. `tokens` gives a
    document's size and defaults to its word count. Each leaf takes as many full epochs as fit in its budget, then
    the shortest prefix of one more epoch, in seeded order, that reaches the budget. Documents are never truncated.

    A null name forms its own node. Null and negative sizes count as 0, as do null and empty texts; such documents
    are sampled along with their neighbours in the order. Duplicate rows share a sort key and are sampled together.
    An empty table or a budget of 0 returns no rows.
    """
    if not levels or min(max_epochs, corpus_share, total_tokens or 0) < 0:
        raise ValueError(
            "the tree needs a level, and budgets and epochs cannot be negative"
        )
    path = array(*(column(level.node).cast("string") for level in levels))
    size = (
        word_count(text_column) if tokens is None else greatest(column(tokens), lit(0))
    )
    rows = pack_row(
        docs,
        path=path,
        leaf=to_json(path),
        key=document_key(id_column, text_column),
        size=size.cast("long"),
    )
    sizes = materialise_as_parquet(rows.drop("row"))
    supply = checkpoint_dataframe(
        sizes.groupBy("path", "leaf").agg(F.sum("size").alias("supply"))
    )
    if total_tokens is None:
        total_tokens = round(
            corpus_share * supply.select(zeroifnull(F.sum("supply"))).first()[0]
        )
    budgets = allocate_leaf_budgets(supply, levels, total_tokens, max_epochs).filter(
        "budget > 0"
    )
    leaves = checkpoint_dataframe(
        budgets.selectExpr(
            "leaf", "budget", "budget div supply AS epochs", "budget % supply AS rest"
        )
    )

    sort_key = xxhash64(lit(seed), "epochs", "key")
    partial_epoch = lookup(sizes, leaves, ["leaf"]).filter("rest > 0")
    sizes_by_key = partial_epoch.groupBy("leaf", "rest", sort_key.alias("draw")).agg(
        F.sum("size").alias("size")
    )
    prefixes = with_running_total(sizes_by_key, ["leaf"], ["draw"], "size").filter(
        col("before") < col("rest")
    )
    cutoffs = checkpoint_dataframe(
        leaves.join(
            prefixes.groupBy("leaf").agg(F.max("draw").alias("last_draw")),
            "leaf",
            "left",
        )
    )

    num_epochs = col("epochs") + when(sort_key <= col("last_draw"), 1).otherwise(0)
    sampled_df = lookup(rows, cutoffs, ["leaf"]).filter(num_epochs > 0)
    exploded_df = sampled_df.withColumn(
        "epoch", explode(sequence(lit(0), num_epochs.cast("int") - 1))
    )
    return unpacked(
        exploded_df, epoch=col("epoch"), n_tokens=col("size"), leaf_budget=col("budget")
    )
