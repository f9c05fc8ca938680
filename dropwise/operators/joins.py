"""Stream-static and stream-stream joins. Null keys never match, and duplicate keys produce one row per pair."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count_if,
    explode,
    expr,
    lit,
    sequence,
)

from dropwise.operators.aggregates import aggregate
from dropwise.operators.skew import grid_cell_salt, spread, choose_grid_size
from dropwise.session import settings

_LEFT_CELL = "_left_cell"
_RIGHT_CELL = "_right_cell"
_SALT = "_salt"


def enrich(
    stream: DataFrame,
    lookup: DataFrame,
    on: Sequence[str] | Sequence[Column],
    how: str = "inner",
    suffix: str = "_lookup",
) -> DataFrame:
    """Join a stream to a lookup table. With `how="left"`, unmatched stream rows are kept.

    When joining on column names, the join keys appear once and other conflicting lookup columns get `suffix`. When
    joining on conditions, all columns are kept and can be qualified as `stream.<name>` and `lookup.<name>`. At least
    one condition must be an equi-join predicate, to avoid comparing every pair of rows.

    No broadcast hint is applied: Spark broadcasts the table if it is below the session's size threshold, and
    otherwise shuffles both sides and splits skewed partitions.
    """
    if not on:
        raise ValueError("A join needs at least one key or condition")
    if isinstance(on[0], str):
        conflicting_cols = (
            set(lookup.columns).intersection(stream.columns).difference(on)
        )
        lookup = lookup.withColumnsRenamed(
            {name: name + suffix for name in conflicting_cols}
        )
    elif _is_nested_loop_join(stream, lookup, on):
        raise ValueError("A join needs at least one equality between its two sides")
    return stream.alias("stream").join(lookup.alias("lookup"), list(on), how)


def _is_nested_loop_join(
    stream: DataFrame, lookup: DataFrame, conditions: Sequence[Column]
) -> bool:
    """Return True if Spark finds no equi-join key. Uses empty DataFrames, as a stream has no physical plan yet."""
    left, right = (
        df.sparkSession.createDataFrame([], df.schema) for df in (stream, lookup)
    )
    joined = left.alias("stream").join(right.alias("lookup"), list(conditions))
    return bool(
        re.match(
            "BroadcastNestedLoop|Cartesian",
            joined._jdf.queryExecution().sparkPlan().nodeName(),
        )
    )


def join_incrementally(
    new: tuple[DataFrame, DataFrame],
    existing: tuple[DataFrame, DataFrame],
    join_keys: Sequence[str],
) -> DataFrame:
    """Join the new and existing rows of both sides, returning only matches that involve at least one new row."""
    (new_left, new_right), (existing_left, existing_right) = new, existing
    return new_left.join(new_right.union(existing_right), list(join_keys)).union(
        existing_left.join(new_right, list(join_keys))
    )


@dataclass(frozen=True)
class TimeBoundedJoin:
    """A stream-stream left join with an event-time range constraint.

    Every key is salted over a `cells` by `cells` grid, so a key that becomes hot on either side at any time is
    distributed across tasks. This multiplies the state size by `cells`. If the number of state `partitions` is given,
    the grid size is limited to suit it, and each of a key's cells maps to a different partition. Neither value may
    change during the lifetime of a checkpoint.
    """

    keys: Sequence[str]
    left_time: str
    right_time: str
    wait: timedelta
    cells: int
    partitions: int | None = None

    @property
    def copies(self) -> int:
        """The replication factor of each row in the join state, equal to the grid's side length."""
        return (
            choose_grid_size(self.cells, self.partitions)
            if self.partitions
            else self.cells
        )

    def start(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return matches whose event times are at most `wait` apart, plus left rows that expire unmatched.

        Both time columns need a watermark so that rows that can no longer match are evicted from state. Pass each
        micro-batch of the result through `settle`.
        """
        left, right = spread(left, right, self.copies, _LEFT_CELL)
        right, left = spread(right, left, self.copies, _RIGHT_CELL)
        join_keys = [*self.keys, _LEFT_CELL, _RIGHT_CELL]
        if self.partitions:
            salt = grid_cell_salt(
                self.keys, _LEFT_CELL, _RIGHT_CELL, self.copies, self.partitions
            )
            left, right, join_keys = (
                left.withColumn(_SALT, salt),
                right.withColumn(_SALT, salt),
                [*join_keys, _SALT],
            )
        interval = expr(f"INTERVAL '{self.wait.total_seconds():f}' SECOND")
        time_condition = col(self.right_time).between(
            col(self.left_time) - interval, col(self.left_time) + interval
        )
        key_conditions = [
            col(f"left.{key}") == col(f"right.{key}") for key in join_keys
        ]
        # Spark adds intervals in the session time zone, where a DST transition can make a day 23 hours long.
        with settings(left.sparkSession, {"spark.sql.session.timeZone": "UTC"}):
            joined = left.alias("left").join(
                right.alias("right"), [*key_conditions, time_condition], "left"
            )
        return joined.select(
            "left.*",
            *(f"right.{name}" for name in right.columns if name not in join_keys),
        ).drop(_SALT)

    def settle(self, batch: DataFrame) -> DataFrame:
        """Remove the extra unmatched rows that replication adds to a micro-batch.

        A left row is unmatched only if all its replicas are. Replicas share an event time, so they expire together.
        Rows that bypassed the join are returned unchanged.
        """
        is_unmatched_replica = (
            col(self.right_time).isNull() & col(_RIGHT_CELL).isNotNull()
        )
        group_cols = [name for name in batch.columns if name != _RIGHT_CELL]
        cell_counts = array(
            *(count_if(col(_RIGHT_CELL) == cell) for cell in range(self.copies))
        )
        unmatched_counts = aggregate(
            batch.where(is_unmatched_replica),
            group_cols,
            _copies=array_min(cell_counts),
        ).where(col("_copies") > 0)
        unmatched_rows = unmatched_counts.select(
            *group_cols, explode(sequence(lit(1), "_copies"))
        ).select(*group_cols)
        return (
            batch.where(~is_unmatched_replica)
            .select(*group_cols)
            .unionByName(unmatched_rows)
            .drop(_LEFT_CELL)
        )
