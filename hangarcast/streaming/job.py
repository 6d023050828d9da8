"""Base class and runner for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hangarcast.sinks.stored_table import Batch
from hangarcast.sources import FleetData


class StreamJob(ABC):
    """A Structured Streaming query that keeps stored tables up to date.

    Rows can arrive weeks late and must not be dropped, so a watermark could never evict entries
    from a state store. State is kept in the output tables instead. Each micro-batch appends only
    its own partial aggregates, which are merged on read and compacted periodically.

    On restart, Spark replays the unfinished micro-batch with the same batch ID, and tables that
    have already applied it skip it. This gives exactly-once semantics, as long as the checkpoint
    and the tables in ``folder`` are kept together.
    """

    def __init__(self, data: FleetData, folder: str) -> None:
        self.data = data
        self.folder = folder

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the input stream, projected to the columns that ``apply`` needs."""

    @abstractmethod
    def apply(self, batch: Batch, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all micro-batches so far. Safe to read while the query runs."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.source().writeStream.trigger(**trigger)
        writer = writer.foreachBatch(
            lambda df, batch_id: self.apply(Batch("stream", batch_id), df)
        )
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def run(self, every: str | None = None) -> DataFrame:
        """Process the available data and return the result. With ``every``, run until stopped."""
        self.start(every).awaitTermination()
        return self.result()


def run_together(jobs: Sequence[StreamJob], every: str) -> None:
    """Run jobs concurrently until one terminates or fails, then stop the others."""
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job.start(every))
            stack.callback(queries[-1].stop)
        while not any(query.awaitTermination(timeout=1) for query in queries):
            pass
