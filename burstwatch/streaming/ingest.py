"""Feed ingestion on landed feed lines as a stream.

Each micro-batch validates its lines once and keeps them cached while it
writes the quarantine, the published wire records and the ingested table into
folders named by its batch id.  Rows lost with an executor are validated again
from the landed files.  A replayed batch replaces its own folders, so a stop
and restart at any point neither loses nor repeats a line in any output.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burstwatch.operators import statuses
from burstwatch.plans.ingest import INGESTED_COLUMNS, QUARANTINE_COLUMNS, IngestOutputs
from burstwatch.sinks import records
from burstwatch.streaming import increments

INGESTED_SCHEMA = (
    "line_id BIGINT, landed_at TIMESTAMP, content STRING, year STRING, month STRING, "
    "date STRING, time STRING, event_time TIMESTAMP"
)
QUARANTINE_SCHEMA = "line_id BIGINT, value STRING, reject_reason STRING"


class IngestStream:
    def __init__(self, spark: SparkSession, outputs: IngestOutputs, checkpoint: str, key: str = "one") -> None:
        self.spark = spark
        self.outputs = outputs
        self.checkpoint = checkpoint
        self.key = key
        increments.ensure_table(spark, outputs.ingested, INGESTED_SCHEMA)
        increments.ensure_table(spark, outputs.quarantine, QUARANTINE_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        validated = statuses.validate(batch).drop("_json").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejected = validated.filter(F.col("reject_reason").isNotNull()).select(*QUARANTINE_COLUMNS)
            increments.write_batch(rejected, self.outputs.quarantine, batch_id)
            wire = statuses.to_wire(validated.filter(F.col("reject_reason").isNull()))
            records.write_records(
                statuses.wire_record(wire, self.key), increments.batch_folder(self.outputs.published, batch_id), extra=("line_id",)
            )
            increments.write_batch(wire.select(*INGESTED_COLUMNS), self.outputs.ingested, batch_id)
        finally:
            validated.unpersist()

    def start(self, source: DataFrame, available_now: bool = False, interval: str | None = None) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif interval:
            writer = writer.trigger(processingTime=interval)
        return writer.start()

    def run_available(self, source: DataFrame) -> None:
        self.start(source, available_now=True).awaitTermination()

    def ingested(self) -> DataFrame:
        return increments.read_batches(self.spark, self.outputs.ingested, INGESTED_SCHEMA).select(*INGESTED_COLUMNS)

    def quarantined(self) -> DataFrame:
        return increments.read_batches(self.spark, self.outputs.quarantine, QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)
