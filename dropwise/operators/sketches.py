"""Approximate aggregates with fixed-size state, regardless of row count or cardinality."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from dropwise.operators.aggregates import aggregate
from dropwise.operators.relational import all_not_null

# Above this many groups per task, Spark falls back from in-memory hash aggregation to sort-based aggregation.
# These sketches stay under about 100 kB per group, so the default of 128 is far too low.
SKETCH_TUNING = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 4096}


def distinct_estimate(col_name: str, lg_config_k: int = 14) -> Column:
    """Estimate the distinct count with HyperLogLog. The default uses 16 kB and has a standard error of 0.8%."""
    # Hash first because the sketch ignores empty strings.
    hashed = when(col(col_name).isNotNull(), xxhash64(col_name))
    return hll_sketch_estimate(hll_sketch_agg(hashed, lg_config_k))


def quantile_estimates(
    col_name: str, probabilities: Sequence[float], rank_error: float = 0.001
) -> Column:
    """Return an array of approximate quantiles, each an input value within `rank_error` of the requested rank."""
    return percentile_approx(col_name, list(probabilities), round(1 / rank_error))


@dataclass(frozen=True)
class FrequentItems:
    """Finds heavy hitters: every item with at least `share` of all rows, and none below `share - tolerance`.

    Items are hashed into shards, each with a Misra-Gries summary. Partial aggregation before the shuffle keeps
    a hot key from costing more than any other. The error bounds are deterministic, not probabilistic.
    """

    item: str
    share: float
    tolerance: float
    shards: int = 16

    def summarize(self, df: DataFrame) -> DataFrame:
        """Build one summary row per shard, ignoring null items."""
        num_candidates = math.ceil(1 / (self.share - self.tolerance))
        # A summary with n counters overestimates by at most 3.5 / n of its rows. Keep that within half the tolerance.
        num_counters = max(num_candidates, math.ceil(7 / self.tolerance))
        return aggregate(
            df.where(all_not_null(self.item)),
            [pmod(xxhash64(self.item), self.shards).alias("shard")],
            row_count=count("*"),
            leaders=call_function(
                "approx_top_k", col(self.item), lit(num_candidates), lit(num_counters)
            ),
        )

    def report(self, summaries_df: DataFrame) -> DataFrame:
        """Select the frequent items from a bounded set of candidates, with `estimated_rows` and `total_rows`."""
        merged_df = aggregate(
            summaries_df,
            [],
            total_rows=F.sum("row_count"),
            leaders=collect_list("leaders"),
        )
        candidates_df = merged_df.select(
            inline(flatten("leaders")).alias(self.item, "estimated_rows"), "total_rows"
        )
        return candidates_df.where(
            col("estimated_rows")
            >= (self.share - self.tolerance / 2) * col("total_rows")
        )
