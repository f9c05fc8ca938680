"""Plans for operational monitoring of feeds and jobs."""

import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dropwise import storage
from dropwise.jobs import operations as jobs
from dropwise.plans.replay import Replay
from dropwise.sources.feeds import CAR_ADS, FEEDS

DELIVERIES_SQL = " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS feed, drop_no, count(*) AS row_count,
        count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in feed.columns)}) AS incomplete_rows,
        min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
    FROM {feed.name} GROUP BY drop_no
    """ for feed in FEEDS)


def all_feeds_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery metrics per feed and drop, using six concurrent streams."""
    with Replay(spark, data_dir) as replay:
        sources = dict(
            zip((feed.name for feed in FEEDS), replay.backlogs(*FEEDS, stamped=True))
        )
        return jobs.report_deliveries(spark, sources, replay.output, replay.run())


def trigger_cadence_report(
    spark: SparkSession,
    data_dir: str,
    *,
    intervals: Sequence[int] = jobs.TRIAL_INTERVALS,
    pause_seconds: float = 2,
) -> DataFrame:
    """Report micro-batch start, duration, wait times and overrun for the body price job under different triggers.

    By default, compares running without a trigger interval against two processing-time intervals. The first drop
    is available at startup, and each later drop lands after a pause. Triggers use wall-clock time, so this takes
    up to a minute longer than delivering the drops.
    """
    with Replay(spark, data_dir) as replay:
        drops = replay.hold(CAR_ADS)

        def deliver_drops(drop_numbers: Sequence[int], delay_seconds: float) -> None:
            for drop_no in drop_numbers:
                time.sleep(delay_seconds)
                storage.touch_files(spark, f"{drops.waiting}/drop={drop_no}")
                drops.land(drop_no)

        deliver_drops(drops.numbers[:1], 0)
        deliver_remaining = partial(deliver_drops, drops.numbers[1:], pause_seconds)
        run = replay.run()
        return jobs.compare_triggers(
            spark,
            drops.folder,
            replay.output,
            run,
            intervals=intervals,
            deliver=deliver_remaining,
        )
