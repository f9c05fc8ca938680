"""Utilities for configuring, starting and awaiting streaming queries."""

import logging
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dropwise import storage
from dropwise.session import settings, filter_unset_config

log = logging.getLogger(__name__)

IMMEDIATE = "immediate"
ONCE = "once"
AVAILABLE_NOW = "available_now"

_NAMED_TRIGGERS = {
    IMMEDIATE: {"processingTime": "0 seconds"},
    ONCE: {"once": True},
    AVAILABLE_NOW: {"availableNow": True},
}

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_LOW_STATE_OVERHEAD_CONFIG = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted file system, the default checkpoint file manager spawns several shell commands per file rename.
_MOUNTED_CHECKPOINT_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class Run:
    """Run configuration for a streaming job, excluding its sources and sinks.

    Attributes:
        checkpoint: The checkpoint location for offsets and state. A restarted job resumes from it.
        trigger: `"immediate"` starts a batch as soon as data is available; an interval such as
            `"5 seconds"` uses a fixed schedule. `"available_now"` processes the backlog within the job's per-batch
            file limit and stops; `"once"` processes it in a single batch. Most jobs default to `"immediate"`.
        name: The query's name in progress reports.
        partitions: Number of shuffle and state partitions; defaults to the session setting. The first start
            fixes it for the lifetime of the checkpoint.
        options: Spark SQL settings that apply only to this query.
        large_state: Keep state in RocksDB instead of on the heap, unless the session configures its own state
            store provider. Jobs whose state grows with the data enable this.
    """

    checkpoint: str
    trigger: str | None = None
    name: str | None = None
    partitions: int | None = None
    options: Mapping[str, object] = field(default_factory=dict)
    large_state: bool = False

    def by_default(
        self, *, trigger: str | None = None, name: str | None = None
    ) -> "Run":
        """Return a copy with these defaults applied where `trigger` or `name` is unset."""
        return replace(self, trigger=self.trigger or trigger, name=self.name or name)

    def with_options(self, defaults: Mapping[str, object]) -> "Run":
        """Return a copy with additional SQL settings. Existing options take precedence."""
        return replace(self, options={**defaults, **self.options})

    def with_large_state(self) -> "Run":
        return replace(self, large_state=True)

    def with_prompt_watermark(self) -> "Run":
        """Filter late rows using the watermark from all previous batches. For queries with one stateful operator.

        By default Spark filters with a watermark that lags by one batch, so whether a row is late depends on
        whether the query was idle between two drops.
        """
        return self.with_options(
            {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
        )

    def with_less_state_upkeep(self) -> "Run":
        """Reduce the overhead of large state without changing results. For streams with frequent batches.

        Disables no-data micro-batches, so finalized rows are emitted with the next input or heartbeat. Also disables
        RocksDB row tracking to avoid a read before each write, so progress reports lack the total state row count.
        """
        return self.with_options(_LOW_STATE_OVERHEAD_CONFIG)

    def branch(self, name: str) -> "Run":
        """Derive the configuration for one query of a multi-query job, with its own name and checkpoint."""
        full_name = f"{self.name}-{name}" if self.name else name
        return replace(self, checkpoint=f"{self.checkpoint}/{name}", name=full_name)

    def has_begun(self, spark: SparkSession) -> bool:
        """Return whether a batch has ever been started on this checkpoint."""
        return storage.has_children(spark, f"{self.checkpoint}/offsets")

    def first_partitions(self, spark: SparkSession) -> int:
        """Return the number of state partitions this run would use for a new checkpoint."""
        key = "spark.sql.shuffle.partitions"
        return int(self._settings(spark).get(key) or spark.conf.get(key))

    def remember(self, spark: SparkSession, name: str, value: object) -> str:
        """Persist a parameter that affects state, unless the checkpoint already has it. Return the stored value."""
        path = f"{self.checkpoint}/pinned/{name}"
        if not storage.exists(spark, path):
            storage.write_text(spark, path, str(value))
        return storage.read_text(spark, path)

    def pin(self, spark: SparkSession, name: str, value: object) -> None:
        """Persist a parameter that affects state, raising `ValueError` on a restart with a different value."""
        if (stored_value := self.remember(spark, name, value)) != str(value):
            raise ValueError(
                f"{self.checkpoint} was started with {name}={stored_value}"
            )

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query. The query copies the session config, so the session's settings are restored afterwards."""
        trigger = self.trigger or IMMEDIATE
        writer = writer.trigger(
            **_NAMED_TRIGGERS.get(trigger, {"processingTime": trigger})
        )
        with _start_lock, settings(spark, self._settings(spark)):
            return writer.start(queryName=self.name, checkpointLocation=self.checkpoint)

    def _settings(self, spark: SparkSession) -> dict[str, object]:
        is_mounted = storage.to_uri(spark, self.checkpoint).startswith("file:")
        defaults = (_MOUNTED_CHECKPOINT_CONFIG if is_mounted else {}) | (
            _ROCKSDB_STATE_CONFIG if self.large_state else {}
        )
        partition_config = (
            {"spark.sql.shuffle.partitions": self.partitions} if self.partitions else {}
        )
        return {
            **filter_unset_config(spark, defaults),
            **partition_config,
            **self.options,
        }


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop a query when the `with` block exits, even on an exception."""
    try:
        yield query
    finally:
        query.stop()


def await_termination(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query to terminate, raising its exception if it failed."""
    with running(query):
        query.awaitTermination()
    return query


def drain_and_stop(query: StreamingQuery) -> StreamingQuery:
    """Process all available input of a long-running query, then stop it."""
    with running(query):
        query.processAllAvailable()
    return query


class StreamsFailedError(RuntimeError):
    """Raised when one or more supervised queries fail. `failures` maps query names to their exceptions."""

    def __init__(self, failures: Mapping[str, Exception]):
        super().__init__(f"Failed streams: {', '.join(sorted(failures))}")
        self.failures = dict(failures)


def supervise_queries(
    query_factories: Mapping[str, Callable[[], StreamingQuery]],
) -> None:
    """Start the named queries, wait for all of them to terminate, and ensure they are stopped on exit.

    Startup and runtime failures are logged immediately and do not block the other queries. They are raised as
    `StreamsFailedError` once all queries have terminated.
    """
    active_queries: dict[str, StreamingQuery] = {}
    failures: dict[str, Exception] = {}

    @contextmanager
    def capture_failure(name: str) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            log.error("Stream %s failed: %s", name, error)
            failures[name] = error
            active_queries.pop(name, None)

    with ExitStack() as stack:
        for name, start_query in query_factories.items():
            with capture_failure(name):
                active_queries[name] = stack.enter_context(running(start_query()))
        while active_queries:
            for name, query in list(active_queries.items()):
                with capture_failure(name):
                    if query.awaitTermination(1):
                        del active_queries[name]
    if failures:
        raise StreamsFailedError(failures) from next(iter(failures.values()))
