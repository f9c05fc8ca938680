"""Key salting for skewed joins.

Spark splits skewed partitions automatically in batch and stateless queries, but not in stateful ones, where a
key's state lives in a single partition. For those, one side's rows are distributed across cells and the other
side's rows are replicated to every cell. Each matching pair is still joined exactly once.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Both values determine state partitioning, so existing checkpoints depend on them.
_PARTITIONS_PER_CELL = 4
_SALTS_PER_CELL = 16

# With n cells, about one salt in n matches, so few rows need more attempts than this allows.
_LIKELY_SALTS_PER_CELL = 4


def choose_grid_size(max_size: int, num_partitions: int) -> int:
    """Choose the side length of the square salting grid: at least two, but capped at `max_size`.

    A larger grid replicates every row more times. With few partitions, that overhead outweighs the benefit of
    splitting a hot key.
    """
    return min(max_size, max(2, math.isqrt(num_partitions // _PARTITIONS_PER_CELL)))


def spread(
    salted_df: DataFrame, replicated_df: DataFrame, num_cells: int, cell_col: str
) -> tuple[DataFrame, DataFrame]:
    """Add the join key `cell_col`, assigning `salted_df` rows to one cell each and `replicated_df` rows to all cells."""
    # Include the partition ID in the hash so that duplicate rows are distributed too.
    row_hash = xxhash64(*salted_df.columns, spark_partition_id())
    return (
        salted_df.withColumn(cell_col, pmod(row_hash, lit(num_cells)).cast("int")),
        replicated_df.withColumn(
            cell_col, explode(sequence(lit(0), lit(num_cells - 1)))
        ),
    )


def grid_cell_salt(
    keys: Sequence[str],
    grid_row: str,
    grid_column: str,
    grid_size: int,
    num_partitions: int,
) -> Column:
    """Compute a salt that places the cells of a key's grid in different partitions.

    The salt must follow `keys`, `grid_row` and `grid_column` in the join keys.

    Spark hash-partitions state by the join keys, so cells would otherwise often collide. Partitions are assigned
    to cells round-robin from a key-dependent offset, and each cell uses the first salt that hashes it to one of
    its partitions. Both sides of a join compute the same salt, so the result is unchanged.
    """
    num_slots = min(grid_size**2, num_partitions)
    offset = pmod(xxhash64(*keys), num_partitions)
    target_slot = (col(grid_row) * grid_size + col(grid_column)) % num_slots

    def keep_matching_salt(salt: Column) -> Column:
        slot = (
            pmod(F.hash(*keys, grid_row, grid_column, salt) - offset, num_partitions)
            % num_slots
        )
        return when(slot == target_slot, salt)

    # F.aggregate is interpreted and cannot exit early. Unrolled salts use codegen and short-circuit on a match.
    unrolled_salts = [
        keep_matching_salt(lit(salt))
        for salt in range(1, _LIKELY_SALTS_PER_CELL * num_slots + 1)
    ]
    remaining_salts = sequence(
        lit(len(unrolled_salts) + 1), lit(_SALTS_PER_CELL * num_slots)
    )
    fallback_salt = aggregate(
        remaining_salts,
        lit(None).cast("int"),
        lambda acc, salt: coalesce(acc, keep_matching_salt(salt)),
    )
    return coalesce(*unrolled_salts, fallback_salt, lit(0))
