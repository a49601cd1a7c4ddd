"""The current posts of the feed, without those that their authors have deleted.

The table is kept up to date as feed lines land.  A deleted post stays as a row
that holds its id and no text.  So a copy of the post that lands after the notice
stays out, and every folder that held the post is written anew without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burstwatch.operators import statuses
from burstwatch.session import scratch_path
from burstwatch.sources.tables import existing, read_feed_lines

POST_COLUMNS = ["id", "content", "event_time", "first_landed"]
ROW_SCHEMA = (
    "id BIGINT, deleted BOOLEAN, first_landed TIMESTAMP, "
    "newest STRUCT<landed_at: TIMESTAMP, line_id: BIGINT, content: STRING, event_time: TIMESTAMP>"
)


def post_rows(feed: DataFrame) -> DataFrame:
    """What each feed line says about a post: how it reads now, or that it is gone.

    A line can do both.  Lines that are neither a valid post with an id nor a deletion notice are left out.
    """
    parsed = statuses.to_wire(statuses.validate(feed))
    newest = F.when(F.col("reject_reason").isNull(), F.struct("landed_at", "line_id", "content", "event_time"))
    nothing = F.lit(None).cast("timestamp")
    said = F.array(
        F.struct(F.col("status_id").alias("id"), F.lit(False).alias("deleted"), F.col("landed_at").alias("first_landed"), newest.alias("newest")),
        F.struct(F.col("deleted_id").alias("id"), F.lit(True).alias("deleted"), nothing.alias("first_landed"), F.when(F.lit(False), newest).alias("newest")),
    )
    return parsed.select(F.inline(said)).filter("id IS NOT NULL AND (deleted OR newest IS NOT NULL)")


def merged(rows: DataFrame) -> DataFrame:
    """One row for each post: its newest line stands, and a deleted post keeps its id alone."""
    gone = F.max("deleted")
    return rows.groupBy("id").agg(
        gone.alias("deleted"),
        F.when(~gone, F.min("first_landed")).alias("first_landed"),
        F.when(~gone, F.max("newest")).alias("newest"),
    )


class PostTable:
    """Posts at ``path``, in ``folders`` folders by a hash of their id.

    ``folders`` must stay the same for the life of a table.  An update rewrites the
    folders whose posts the new lines name and leaves the others as they are.  The
    landed feed remains the source: applying it again, in any order, gives the same table.
    """

    def __init__(self, spark: SparkSession, path: str, folders: int = 64) -> None:
        self.spark = spark
        self.path = path
        self.folders = folders

    def apply(self, feed: DataFrame) -> None:
        """Take in landed feed lines; safe to repeat."""
        folder = F.pmod(F.xxhash64("id"), F.lit(self.folders)).cast("int")
        rows = post_rows(feed)
        stored = {int(name.rpartition("=")[2]): name for name, _ in existing(self.spark, f"{self.path}/folder=*")}
        if stored:
            named = [row[0] for row in rows.select(folder).distinct().collect()]
            touched = [stored[number] for number in named if number in stored]
            if touched:
                rows = rows.unionByName(self.spark.read.schema(ROW_SCHEMA).parquet(*touched))
        placed = merged(rows).withColumn("folder", folder).hint("rebalance", F.col("folder"))
        writer = placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("folder").parquet(self.path)

    def follow(self, feed: DataFrame, checkpoint: str, **trigger) -> StreamingQuery:
        """Keep the table up to date with a stream of feed lines."""
        writer = feed.writeStream.foreachBatch(lambda batch, _: self.apply(batch)).option("checkpointLocation", checkpoint)
        return writer.trigger(**trigger).start() if trigger else writer.start()

    def posts(self) -> DataFrame:
        """The posts that remain, as last written."""
        rows = self.spark.read.schema(f"{ROW_SCHEMA}, folder INT").parquet(self.path).filter("NOT deleted")
        return rows.select("id", "newest.content", "newest.event_time", "first_landed").select(*POST_COLUMNS)


def apply_deletions(spark: SparkSession, root: str) -> DataFrame:
    """One current row for each post of the landed feed that its author has not deleted."""
    table = PostTable(spark, scratch_path(spark, "posts"))
    table.apply(read_feed_lines(spark, root))
    return table.posts()
