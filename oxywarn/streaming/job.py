"""Run Structured Streaming jobs with exactly-once table writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from oxywarn.runtime import scratch_scope
from oxywarn.sources import filesystem


def batch_tag(batch_id: int) -> str:
    """Return a micro-batch's ``KeyedTable`` commit tag, which makes replays idempotent."""
    return f"batch-{batch_id}"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and result reader.

    ``folder`` holds both the checkpoint and the job's tables. They must be kept together because
    the tables detect replayed batches by the batch ID recorded in the checkpoint.
    """

    stream: DataFrame
    folder: str
    process: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def drain(self) -> DataFrame:
        """Process all new input since the last run, stop, and return the current result.

        If no batch has ever been committed, the job's tables are created empty.
        """
        spark = self.stream.sparkSession
        self._start(availableNow=True).awaitTermination()
        if not filesystem.exists(
            spark, filesystem.join(self._checkpoint, "commits", "[0-9]*")
        ):
            self._process_and_tidy(spark.createDataFrame([], self.stream.schema), -1)
        return self.result()

    def follow(self, interval: str = "30 seconds") -> StreamingQuery:
        """Process new input every ``interval`` until the returned query is stopped."""
        return self._start(processingTime=interval)

    @property
    def _checkpoint(self) -> str:
        return filesystem.join(self.folder, "checkpoint")

    def _process_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            self.process(batch_df, batch_id)

    def _start(self, **trigger_options: bool | str) -> StreamingQuery:
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint)
            .foreachBatch(self._process_and_tidy)
            .trigger(**trigger_options)
            .start()
        )
