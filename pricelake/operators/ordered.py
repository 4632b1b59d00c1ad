"""Skew-resistant window functions for groups of any size.

A standard window sorts each group in one task, and one index or currency can hold a third of all
ticks. ``GroupOrder`` range-partitions such groups by their sort order: slice boundaries are chosen
from a sample, each slice is windowed independently, and any state it needs from other slices is
carried over. Sampling affects only the boundaries; the results are always exact. When no group is
large, a standard window is used. The sample is also used to estimate the number of partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from pricelake.operators.sizing import repartition_if_needed, estimate_num_partitions
from pricelake.session import num_shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.pricelake.minSliceRows"
MAX_REACH = 5

_DEFAULT_MIN_SLICE_ROWS = 50_000
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 100_000
_SAMPLES_PER_SLICE = 100

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be combined from per-slice results.

    ``within`` computes the result inside one slice. ``total(value)`` aggregates a whole slice and
    is applied again across the slices in the frame ``slices``. ``merge`` combines that aggregate
    with the within-slice result.
    """

    within: Callable[[WindowSpec], Column]
    value: Column
    total: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    slices: tuple[int, int] = _PRECEDING_FRAME


def rank() -> WindowMeasure:
    """Return a measure for the rank: one plus the number of rows that sort strictly earlier."""
    return WindowMeasure(F.rank().over, lit(1), F.sum, _add_offset)


def group_size() -> WindowMeasure:
    """Return a measure for the number of rows in the group."""
    return WindowMeasure(
        _over_frame(count("*"), _UNBOUNDED_FRAME),
        lit(1),
        F.sum,
        coalesce,
        _UNBOUNDED_FRAME,
    )


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum of a non-null value up to and including the current row."""
    return WindowMeasure(
        _over_frame(F.sum(value), _CUMULATIVE_FRAME), value, F.sum, _add_offset
    )


def running_max(value: Column) -> WindowMeasure:
    """Return a measure for the maximum non-null value up to and including the current row."""
    return WindowMeasure(
        _over_frame(F.max(value), _CUMULATIVE_FRAME), value, F.max, greatest
    )


def preceding_max(value: Column) -> WindowMeasure:
    """Return a measure for the maximum non-null value before the current row."""
    return WindowMeasure(
        _over_frame(F.max(value), _PRECEDING_FRAME), value, F.max, greatest
    )


def previous(value: Column) -> WindowMeasure:
    """Return a lag measure: a faster ``preceding_max`` for values that ascend in sort order."""
    return WindowMeasure(lag(value).over, value, F.max, greatest)


@dataclass(frozen=True)
class GroupOrder:
    """A window over ``keys``, ascending by ``order``, with slice boundaries for large groups."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0
    width: int | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "GroupOrder":
        """Sample ``rows`` in a single pass to find the groups that need slicing.

        Only the key and order columns are read and duplicates are harmless, so it is cheapest to
        pass rows as scanned, before they are deduplicated or enriched.
        """
        spark = rows.sparkSession
        min_slice_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS))
        )
        min_slice_rows = max(min_slice_rows, MAX_REACH + 1)
        stride = min(_SAMPLES_PER_SLICE, min_slice_rows)
        num_slices = min(
            num_shuffle_partitions(spark) * _SLICES_PER_PARTITION, _MAX_SLICES
        )

        sort_keys = rows.select(*keys, struct(*order).alias("at"))
        sample = sort_keys.sample(fraction=stride / min_slice_rows, seed=0).persist()
        try:
            sample_size = sample.count()
            num_partitions = estimate_num_partitions(
                spark, sample_size * min_slice_rows / stride
            )
            if sample_size <= stride:
                return cls(keys, order, width=num_partitions)
            num_slices = min(max(num_slices, num_partitions or 0), _MAX_SLICES)
            stride = min(max(sample_size // num_slices, stride), _SAMPLES_PER_SLICE)
            # Cap the total number of boundaries at about ``num_slices``, regardless of data size.
            subsample = sample.sample(
                fraction=min(1.0, stride * num_slices / sample_size), seed=num_slices
            )
            boundaries, arrow_table = _collect_slice_table(
                _compute_slice_boundaries(subsample, keys, stride)
            )
        finally:
            sample.unpersist()
        if arrow_table.num_rows == 0:
            return cls(keys, order, width=num_partitions)
        return cls(
            keys,
            order,
            boundaries,
            pc.max(pc.list_value_length(arrow_table["_cuts"])).as_py(),
            num_partitions,
        )

    def running(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column for each measure."""
        if self.cuts is None:
            window, rows = self._window(), self._dealt(rows)
            return rows.withColumns(
                {name: measure.within(window) for name, measure in measures.items()}
            )

        window = self._window("_slice")
        merged_cols = {
            name: measure.merge(col("_carried")[name], measure.within(window))
            for name, measure in measures.items()
        }
        # Collect eagerly so this pass is not repeated if a downstream step reads the result twice.
        carried, _ = _collect_slice_table(self._carried(rows, measures))
        if "_slice" not in rows.columns:
            rows = self._dealt(self._with_slice(rows).drop("_cuts"), "_slice")
        joined = _join_slice_table(rows, carried, [*self.keys, "_slice"])
        return joined.withColumns(merged_cols).drop("_slice", "_carried")

    def neighbours(
        self, rows: DataFrame, **columns: Callable[[WindowSpec], Column]
    ) -> DataFrame:
        """Add window expressions that look at most ``MAX_REACH`` rows back or ahead.

        Rows near a boundary are replicated to the adjacent slice. The overlap is measured in
        sampled rows, so ``rows`` must still contain every key and order value that this instance
        was built from. If any group is sliced, the result keeps a ``_slice`` column so that a
        subsequent ``running`` call avoids a second shuffle.
        """
        if self.cuts is None:
            rows = self._dealt(rows)
            return rows.withColumns(
                {name: window_fn(self._window()) for name, window_fn in columns.items()}
            )

        slice_id = col("_slice")
        sort_key = struct(*self.order)
        upper = get("_cuts", slice_id)
        lower = get("_cuts", slice_id - 1)
        target_slices = sequence(
            when(sort_key < lower["after"], slice_id - 1).otherwise(slice_id),
            when(sort_key >= upper["before"], slice_id + 1).otherwise(slice_id),
        )
        window = self._window("_visited")
        replicated = (
            self._with_slice(rows)
            .withColumn("_visited", target_slices)
            .drop("_cuts")
            .withColumn("_visited", explode_outer("_visited"))
        )
        return (
            self._dealt(replicated, "_visited")
            .withColumns(
                {name: window_fn(window) for name, window_fn in columns.items()}
            )
            .filter(slice_id.eqNullSafe(col("_visited")))
            .drop("_slice")
            .withColumnRenamed("_visited", "_slice")
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those of unsliced groups and those of sliced groups."""
        if self.cuts is None:
            return rows, rows.filter(lit(False))
        hot_keys = self.cuts.select(*self.keys)
        return _join_slice_table(rows, hot_keys, self.keys, "anti"), _join_slice_table(
            rows, hot_keys, self.keys, "semi"
        )

    def _dealt(self, rows: DataFrame, *slice_col: str) -> DataFrame:
        return repartition_if_needed(rows, self.width, *self.keys, *slice_col)

    def _window(self, *slice_col: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *slice_col).orderBy(*self.order)

    def _carried(
        self, rows: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Compute the aggregates that each slice carries over from the rest of its group."""
        has_value = reduce(
            or_, (measure.value.isNotNull() for measure in measures.values())
        )
        _, skewed_rows = self.split(rows.filter(has_value))
        values = self._with_slice(skewed_rows).select(
            *self.keys,
            "_slice",
            *(measure.value.alias(name) for name, measure in measures.items()),
        )
        slice_ids = explode(sequence(lit(0), size("_cuts"))).alias("_slice")
        group_window = Window.partitionBy(*self.keys).orderBy("_slice")
        carried = [
            measure.total(col(name))
            .over(group_window.rowsBetween(*measure.slices))
            .alias(name)
            for name, measure in measures.items()
        ]
        return (
            values.unionByName(
                self.cuts.select(*self.keys, slice_ids), allowMissingColumns=True
            )
            .groupBy(*self.keys, "_slice")
            .agg(
                *(
                    measure.total(col(name)).alias(name)
                    for name, measure in measures.items()
                )
            )
            .select(*self.keys, "_slice", struct(*carried).alias("_carried"))
        )

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or before the row, using binary search."""
        if "_slice" in rows.columns:
            return rows
        slice_id = col("_slice")
        sort_key = struct(*self.order)
        sliced = _join_slice_table(rows, self.cuts, self.keys)
        sliced = sliced.withColumn("_slice", when(col("_cuts").isNotNull(), 0))
        for bit in reversed(range(self.most_cuts.bit_length())):
            reached_boundary = get("_cuts", slice_id + (2**bit - 1))["at"] <= sort_key
            sliced = sliced.withColumn(
                "_slice", when(reached_boundary, slice_id + 2**bit).otherwise(slice_id)
            )
        return sliced


def _compute_slice_boundaries(
    sample: DataFrame, keys: Sequence[str], stride: int
) -> DataFrame:
    """Use every ``stride``-th sampled sort key per group as a boundary, with overlap each side."""
    window = Window.partitionBy(*keys).orderBy("at")
    boundary = struct(
        "at",
        lag("at", MAX_REACH).over(window).alias("before"),
        lead("at", MAX_REACH).over(window).alias("after"),
    )
    return (
        sample.repartition(*keys)
        .distinct()
        .select(*keys, boundary.alias("cut"), row_number().over(window).alias("number"))
        .filter((pmod("number", lit(stride)) == 0) & col("cut.after").isNotNull())
        .groupBy(*keys)
        .agg(sort_array(collect_list("cut")).alias("_cuts"))
    )


def _collect_slice_table(slice_table: DataFrame) -> tuple[DataFrame, pa.Table]:
    """Collect a table with at most one entry per slice as a local DataFrame and an Arrow table."""
    # The cast makes nested fields nullable, which Arrow requires for the fields of a null struct.
    nullable = slice_table.select(
        *(col(name).cast(dtype) for name, dtype in slice_table.dtypes)
    )
    arrow_table = nullable.toArrow()
    return (
        slice_table.sparkSession.createDataFrame(arrow_table, nullable.schema),
        arrow_table,
    )


def _join_slice_table(
    rows: DataFrame, slice_table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast join a table with at most one entry per slice, using null-safe key equality."""
    key_aliases = {key: f"_matched_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    broadcast_table = broadcast(slice_table.withColumnsRenamed(key_aliases))
    return rows.join(broadcast_table, condition, how).drop(*key_aliases.values())


def _over_frame(
    aggregate: Column, frame: tuple[int, int]
) -> Callable[[WindowSpec], Column]:
    return lambda window: aggregate.over(window.rowsBetween(*frame))


def _add_offset(carried: Column, within: Column) -> Column:
    return coalesce(carried, lit(0)) + within
