"""Allocate each parent's token budget to its children by weight, capped by their capacity.

Siblings with the same weight and capacity form a group and get the same budget, to within one
token. The allocation is computed per group. A parent with ``n`` tokens has at most ``sqrt(2 * n)``
groups for each weight, so no task ever holds all of a parent's children.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GROUP_KEYS = ["parent", "weight", "capacity"]


def allocate_budgets(children: DataFrame, parents: DataFrame, slices: int) -> DataFrame:
    """Allocate parent budgets to ``children``, returning ``node`` and ``budget`` for each child.

    ``children`` has ``node``, ``parent``, ``weight`` and ``capacity``; ``parents`` has ``node`` and
    ``budget``. All numbers are integers, and weights are positive. A child's shortfall is
    redistributed to its siblings, so their budgets sum to exactly the parent's budget, or to their
    total capacity if that is lower. Each group is hashed into ``slices`` buckets so that its
    remainder tokens can be distributed in parallel.
    """
    children = children.withColumn("slice", F.pmod(F.xxhash64("node"), F.lit(slices)))
    slice_counts_df = children.groupBy(*_GROUP_KEYS, "slice").count()
    groups_df = (
        slice_counts_df.withColumn(
            "offset", exclusive_running_sum(F.col("count"), _GROUP_KEYS, ["slice"])
        )
        .groupBy(_GROUP_KEYS)
        .agg(
            F.sum("count").alias("members"),
            F.collect_list(F.struct("slice", "offset")).alias("slices"),
        )
        .join(parents.withColumnRenamed("node", "parent").hint("merge"), "parent")
    )
    offsets_df = _allocate_group_budgets(groups_df).select(
        *_GROUP_KEYS, "members", "budget", F.inline("slices")
    )

    index_in_group = F.col("offset") + exclusive_running_sum(
        F.lit(1), [*_GROUP_KEYS, "slice"], ["node"]
    )
    budget = _prorate(
        F.col("budget"), F.col("place"), F.col("place") + 1, F.col("members")
    )
    return (
        children.join(offsets_df.hint("merge"), [*_GROUP_KEYS, "slice"])
        .withColumn("place", index_in_group)
        .select("node", budget.alias("budget"))
    )


def exclusive_running_sum(
    value: Column, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Sum ``value`` over the preceding rows with the same ``keys``, excluding the current row."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum(value).over(preceding_window))


def _allocate_group_budgets(groups_df: DataFrame) -> DataFrame:
    """Replace the parent's ``budget`` with the total budget for the group's ``members``.

    Uses water-filling: groups are ordered by capacity per unit of weight. A group is capped if its
    capacity does not exceed its weighted share of the budget ``left`` by the preceding groups. The
    uncapped groups split the remaining budget by weight.
    """
    weight, capacity, remaining_budget, remaining_weight = map(
        F.col, ("weight", "capacity", "left", "among")
    )
    group_weight = F.col("members") * weight
    group_capacity = F.col("members") * capacity
    order_by = ["supply", weight, capacity]
    ordered_window = Window.partitionBy("parent").orderBy(*order_by)
    parent_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_df = groups_df.withColumn("supply", capacity / weight).withColumns(
        {
            "left": F.col("budget")
            - exclusive_running_sum(group_capacity, ["parent"], order_by),
            "among": F.sum(group_weight).over(parent_window)
            - exclusive_running_sum(group_weight, ["parent"], order_by),
        }
    )
    is_capped = _exact_product(capacity, remaining_weight) <= _exact_product(
        weight, remaining_budget
    )
    uncapped_budget, uncapped_weight = (
        F.max(F.when(~is_capped, value)).over(parent_window)
        for value in (remaining_budget, remaining_weight)
    )
    budget = F.when(is_capped, group_capacity).otherwise(
        _prorate(
            uncapped_budget,
            remaining_weight - group_weight,
            remaining_weight,
            uncapped_weight,
        )
    )
    return remaining_df.withColumn("budget", budget)


def _prorate(total: Column, start: Column, end: Column, total_weight: Column) -> Column:
    """Prorate ``total`` to ``[start, end)`` of ``total_weight``, rounding so shares sum exactly."""
    cumulative_start, cumulative_end = (
        F.call_function("div", _exact_product(total, bound), total_weight)
        for bound in (start, end)
    )
    return cumulative_end - cumulative_start


def _exact_product(a: Column, b: Column) -> Column:
    """Multiply as decimals to avoid bigint overflow."""
    return a.cast("decimal(19)") * b.cast("decimal(19)")
