"""Streaming sinks that write to a `TableStore` with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelscore.operators.upsert import upsert
from reelscore.session import suitable_partitions
from reelscore.sources.store import TableStore

POLL_SECONDS = 1


@dataclass(frozen=True)
class RunningJob:
    """A job's streaming queries and a `result` callable that reads its current output."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the queries to terminate and return the result. If one fails, stop them all."""
        try:
            while not all(
                [query.awaitTermination(POLL_SECONDS) for query in self.queries]
            ):
                pass
        finally:
            self.stop()
        return self.result()

    def stop(self) -> None:
        """Stop the queries. They can be resumed from their checkpoints."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class StreamOutput:
    """The destination store and trigger interval for streaming queries.

    With an `interval`, such as `1 minute`, queries run until stopped. Otherwise they process all
    available input and terminate (`availableNow`), which suits scheduled runs.
    """

    store: TableStore
    interval: str | None = None

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> RunningJob:
        """Append to a Parquet file sink, whose metadata log hides uncommitted files."""
        path = self.store.path(name)
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        return RunningJob(
            [self._start(name, writer)],
            lambda: self.store.spark.read.schema(df.schema).parquet(path),
        )

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> RunningJob:
        """Upsert each micro-batch into a small aggregate table by publishing a new version.

        Rows contain full values rather than deltas, so replaying a micro-batch is idempotent.
        """
        query = self.each_batch(
            name, df, lambda batch, _: upsert(self.store, name, batch, keys)
        )
        return RunningJob([query], lambda: self.store.read(name, schema=df.schema))

    def each_batch(
        self, name: str, df: DataFrame, write_batch: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Call `write_batch` at least once with each micro-batch's new or updated rows and ID."""
        return self._start(
            name, df.writeStream.outputMode("update").foreachBatch(write_batch)
        )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_dir = self.store.section("checkpoints").path(name)
        # Unlike batch jobs, streams never coalesce shuffle partitions: each has its state stores.
        with suitable_partitions(self.store.spark):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint_dir)
                .start()
            )
