"""The live monitor: from landed feed lines to alerts.

Three queries run side by side, each with its own checkpoint.  One sets
rejected lines aside with the reason.  One publishes every passing line as a
keyed record.  The detector reads these records as a stream and scores each
tick when it ends, whether or not a new line has come.

Records are handed over through Spark's file sink, whose log lists the files
of finished batches only.  A batch that is repeated after a stop is therefore
read once.  A message bus can take its place: ``passing_records`` gives what
to write to it, and the detector takes any stream of records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burstwatch.config import DEFAULT, DetectorConfig
from burstwatch.operators import statuses
from burstwatch.plans.ingest import QUARANTINE_COLUMNS
from burstwatch.sources.tables import SHARD_RECORDS_SCHEMA, make_folder
from burstwatch.streaming.detector import DetectorStream, StreamPaths


def passing_records(lines: DataFrame, key: str) -> DataFrame:
    """Each valid status of the feed as a record that holds one wire message."""
    passing = statuses.validate(lines).filter("reject_reason IS NULL")
    return statuses.wire_record(statuses.to_wire(passing), key).select(
        F.col("line_id").alias("seq_no"),
        F.lit(0).alias("shard"),
        "partition_key",
        F.col("landed_at").alias("arrival_time"),
        F.col("data").cast("binary").alias("payload"),
    )


class FeedMonitor:
    """Ingest, publish and detect under ``base``, which holds all state and outputs.

    A monitor made anew over the same ``base`` resumes where the last one
    stopped.  ``clock`` is that of :class:`DetectorStream`.
    """

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        cfg: DetectorConfig = DEFAULT,
        key: str = "one",
        clock: Callable[[], float] | None = None,
        close_after_seconds: int = 60,
    ) -> None:
        self.spark = spark
        self.base = base
        self.key = key
        self.detector = DetectorStream(
            spark, StreamPaths.under(f"{base}/detector"), cfg, echo=True, clock=clock, close_after_seconds=close_after_seconds
        )

    def _ingest(self, lines: DataFrame, trigger: dict) -> list[StreamingQuery]:
        rejected = statuses.validate(lines).filter("reject_reason IS NOT NULL").select(*QUARANTINE_COLUMNS)
        outputs = {"quarantine": rejected, "published": passing_records(lines, self.key)}
        return [
            rows.writeStream.format("parquet")
            .option("path", f"{self.base}/{name}")
            .option("checkpointLocation", f"{self.base}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
            for name, rows in outputs.items()
        ]

    def _published(self) -> DataFrame:
        make_folder(self.spark, f"{self.base}/published")
        return self.spark.readStream.schema(SHARD_RECORDS_SCHEMA).parquet(f"{self.base}/published")

    def start(self, lines: DataFrame, interval: str = "10 seconds") -> list[StreamingQuery]:
        """Run until stopped; each tick with a burst is printed when it ends."""
        return [*self._ingest(lines, {"processingTime": interval}), self.detector.start(self._published(), interval=interval)]

    def run_available(self, lines: DataFrame) -> None:
        """Take in all lines there are, then close the remaining ticks."""
        for query in self._ingest(lines, {"availableNow": True}):
            query.awaitTermination()
        self.detector.run_available(self._published())

    def alerts(self) -> DataFrame:
        return self.detector.detections()

    def quarantined(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.base}/quarantine")
