"""Running sums and previous-value lookups over groups that may be too large for one task.

A window function sorts each group in a single task. That fails when one session holds a third of all events, or when
the group is the whole table. This module range-partitions such groups into *slices*, applies the window to each slice
independently, and then adds offsets from the preceding slices. The results are identical to a standard window's.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from meterlake.operators.skew import detect_hot_keys
from meterlake.session import shuffle_partitions
from meterlake.sources.scratch import materialize

_SLICE = "_slice"
_POSITION = "_position"
_TIE_BREAK = "_tie_break"


@dataclass(frozen=True)
class WindowScan:
    """Window columns to compute, partitioned by ``keys`` and sorted by ``order``. Empty ``keys`` means a global window.

    Each mapping is keyed by output column name. ``running`` sums an expression up to and including the current row,
    and ``totals`` sums it over the whole group; both require non-null expressions. ``previous`` takes the last
    non-null value before the current row.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    running: Mapping[str, Column] = field(default_factory=dict)
    totals: Mapping[str, Column] = field(default_factory=dict)
    previous: Mapping[str, Column] = field(default_factory=dict)


def scan_groups(rows: DataFrame, scan: WindowScan) -> DataFrame:
    """Add the scan's window columns to a DataFrame with many small groups and possibly a few hot keys.

    Eagerly counts keys to detect skew. Only hot keys are sliced; all others use a standard window.
    """
    is_hot = detect_hot_keys(rows, scan.keys)
    if is_hot is None:
        return _apply_window_scan(rows, scan)
    # A unique tiebreaker lets identical rows be split across slices. Materializing it keeps it stable on retries.
    hot_rows = materialize(
        rows.filter(is_hot).withColumn(_TIE_BREAK, monotonically_increasing_id())
    )
    hot_results = scan_slices(
        hot_rows, replace(scan, order=[*scan.order, _TIE_BREAK])
    ).drop(_TIE_BREAK)
    return _apply_window_scan(rows.filter(~is_hot), scan).unionByName(hot_results)


def scan_slices(rows: DataFrame, scan: WindowScan) -> DataFrame:
    """Add the scan's window columns to a DataFrame with one or a few groups, all of which may be very large.

    Eagerly sorts and materializes the rows so that the slices and their offsets use the same partition boundaries.
    """
    sorted_df = materialize(
        rows.repartitionByRange(*scan.keys, *scan.order)
        .sortWithinPartitions(*scan.keys, *scan.order)
        .withColumns(
            {_SLICE: spark_partition_id(), _POSITION: monotonically_increasing_id()}
        )
    )
    slice_keys = [_SLICE, *scan.keys]
    partitioned_df = sorted_df.repartitionById(
        shuffle_partitions(rows.sparkSession), _SLICE
    )
    windowed_df = _apply_window_scan(
        partitioned_df, replace(scan, keys=slice_keys, order=[_POSITION])
    )

    offset = col("_carry")
    adjusted_columns = {
        **{name: col(name) + zeroifnull(offset[name]) for name in scan.running},
        **{name: coalesce(offset[name], name) for name in scan.totals},
        **{name: coalesce(name, offset[name]) for name in scan.previous},
    }
    join_condition = [col(key).eqNullSafe(offset[key]) for key in slice_keys]
    # Safe to broadcast: only a slice's first and last groups can span slices, so at most two rows per shuffle partition.
    offsets = broadcast(_compute_slice_offsets(sorted_df, scan))
    return (
        windowed_df.join(offsets, join_condition, "left")
        .withColumns(adjusted_columns)
        .drop("_carry", _SLICE, _POSITION)
    )


def _window_frames(
    keys: Sequence[str], order: Sequence[Column | str]
) -> list[WindowSpec]:
    """Return three window frames: preceding rows, preceding rows plus the current row, and the entire group."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return [
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, 0, Window.unboundedFollowing)
    ]


def _apply_window_scan(rows: DataFrame, scan: WindowScan) -> DataFrame:
    preceding_frame, running_frame, full_frame = _window_frames(scan.keys, scan.order)
    return rows.withColumns(
        {
            **{
                name: F.sum(expr).over(running_frame)
                for name, expr in scan.running.items()
            },
            **{
                name: F.sum(expr).over(full_frame) for name, expr in scan.totals.items()
            },
            **{
                name: last(expr, ignorenulls=True).over(preceding_frame)
                for name, expr in scan.previous.items()
            },
        }
    )


def _compute_slice_offsets(sorted_df: DataFrame, scan: WindowScan) -> DataFrame:
    """Compute each slice's running-sum offsets, group totals and previous values for groups spanning multiple slices."""
    slice_aggregates = sorted_df.groupBy(_SLICE, *scan.keys).agg(
        *[
            F.sum(expr).alias(name)
            for name, expr in {**scan.running, **scan.totals}.items()
        ],
        *[
            max_by(expr, when(expr.isNotNull(), col(_POSITION))).alias(name)
            for name, expr in scan.previous.items()
        ],
    )
    preceding_frame, _, full_frame = _window_frames(scan.keys, [_SLICE])
    offset = struct(
        _SLICE,
        *scan.keys,
        *[F.sum(name).over(preceding_frame).alias(name) for name in scan.running],
        *[F.sum(name).over(full_frame).alias(name) for name in scan.totals],
        *[
            last(name, ignorenulls=True).over(preceding_frame).alias(name)
            for name in scan.previous
        ],
    )
    offsets = slice_aggregates.select(
        offset.alias("_carry"), count("*").over(full_frame).alias("slices")
    )
    return offsets.filter(col("slices") > 1).select("_carry")
