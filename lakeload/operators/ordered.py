"""Running totals and gap detection that avoid sorting an entire group in a single task.

The integer range is partitioned into blocks of ``2 ** BLOCK_BITS`` values, which bounds the size
of each window partition. The same step is then repeated on the much smaller per-block aggregates.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.workspace import materialize

BLOCK_BITS = 20
_WORD_BITS = 32


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_so_far`` and ``<column>_total`` sums within each group of non-null ``keys``.

    ``order_column`` must be a bigint column that is unique within each group.
    """
    materialized = materialize(
        df, least=F.min(order_column), greatest=F.max(order_column)
    )
    span = (
        materialized.count
        and materialized.measures["greatest"] - materialized.measures["least"] + 1
    )
    if min(materialized.count, span) <= 2**BLOCK_BITS:
        totals = {
            f"{c}_total": F.sum(c).over(Window.partitionBy(*keys))
            for c in value_columns
        }
        return _so_far(
            materialized.rows, keys, order_column, value_columns
        ).withColumns(totals)

    block_column = f"{order_column}_block"
    blocked_df = materialized.rows.withColumn(
        block_column, F.shiftright(order_column, BLOCK_BITS)
    )
    block_sums_df = blocked_df.groupBy(*keys, block_column).agg(
        *[F.sum(c).alias(c) for c in value_columns]
    )
    block_offsets_df = add_running_totals(
        block_sums_df, keys, block_column, value_columns
    ).select(
        *keys,
        block_column,
        *[
            (F.col(f"{c}_so_far") - F.col(c)).alias(f"{c}_before")
            for c in value_columns
        ],
        *[f"{c}_total" for c in value_columns],
    )
    return (
        _so_far(blocked_df, [*keys, block_column], order_column, value_columns)
        .join(block_offsets_df.hint("merge"), [*keys, block_column])
        .withColumns(
            {
                f"{c}_so_far": F.col(f"{c}_so_far") + F.col(f"{c}_before")
                for c in value_columns
            }
        )
        .drop(block_column, *[f"{c}_before" for c in value_columns])
    )


def _so_far(
    df: DataFrame, keys: Sequence[str], order_column: str, value_columns: Sequence[str]
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns({f"{c}_so_far": F.sum(c).over(window) for c in value_columns})


def find_missing_ranges(df: DataFrame, column: str, bits: int = 60) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for each maximal gap between the values in ``column``.

    Values must be integers in ``[0, 2 ** bits)``. Nulls and duplicates are ignored.
    """
    ranges_df = _build_present_ranges(df, column)
    gap_dfs = []
    for shift in range(BLOCK_BITS, bits + BLOCK_BITS, BLOCK_BITS):
        # Repartition once so the gap window and the per-block min/max share a shuffle.
        block_id = F.shiftright("first", min(shift, 63))
        blocked_df = ranges_df.withColumn("block", block_id).repartition("block")
        previous_end = F.lag("last").over(Window.partitionBy("block").orderBy("first"))
        gap_dfs.append(
            blocked_df.select(
                (previous_end + 1).alias("gap_start"),
                (F.col("first") - 1).alias("gap_end"),
            )
        )
        ranges_df = blocked_df.groupBy("block").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    return reduce(DataFrame.union, gap_dfs).filter(
        F.col("gap_start") <= F.col("gap_end")
    )


def _build_present_ranges(df: DataFrame, column: str) -> DataFrame:
    """Return disjoint ``first`` to ``last`` ranges that cover exactly the values in ``column``.

    Values are packed into bitmaps before the shuffle, which deduplicates them and shrinks a dense
    sequence by a factor of ``_WORD_BITS``.
    """
    value, bitmap = F.col(column), F.col("bits")
    bit_offset = value % _WORD_BITS
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_offset.cast("int")
    )
    bitmaps_df = df.groupBy((value - bit_offset).alias("base")).agg(
        F.bit_or(bit_mask).alias("bits")
    )

    def find_run_boundaries(shifted_bitmap: Column) -> Column:
        boundary_bits = bitmap.bitwiseAND(F.bitwise_not(shifted_bitmap))
        offsets = F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))
        return F.filter(offsets, lambda offset: F.getbit(boundary_bits, offset) == 1)

    runs = F.arrays_zip(
        find_run_boundaries(F.shiftleft(bitmap, 1)).alias("first"),
        find_run_boundaries(F.shiftright(bitmap, 1)).alias("last"),
    )
    return bitmaps_df.select("base", F.inline(runs)).select(
        *[(F.col("base") + F.col(bound)).alias(bound) for bound in ("first", "last")]
    )
