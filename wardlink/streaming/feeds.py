"""Sources and sinks for the streaming jobs.

Hospital records arrive weeks to years late and must not be dropped, so no job sets a watermark. State
therefore grows with the number of distinct IDs; on a cluster, use the RocksDB state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlink.sources import storage
from wardlink.sources.bucketed_table import BucketedTable
from wardlink.sources.schemas import TABLES, Columns, to_ddl
from wardlink.sources.scratch import scratch_scope


def read_feed(
    spark: SparkSession, table: str, input_dir: str, bytes_per_batch: int = 8 << 30
) -> DataFrame:
    """Stream Parquet files recursively from `input_dir` using the table's declared schema.

    Each micro-batch reads whole files up to `bytes_per_batch`, with a minimum of one file.
    """
    reader = spark.readStream.schema(to_ddl(TABLES[table])).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(str(input_dir), recursiveFileLookup=True)


class StreamingTable:
    """Base class for a streaming query's output table and checkpoint, both stored under `root`.

    Restarting with the same root resumes after the last completed batch. With a trigger `interval`
    such as '1 minute' the query keeps running; otherwise it processes the available data and stops.
    """

    columns: Columns

    def __init__(self, spark: SparkSession, root: str, interval: str | None = None):
        self.spark = spark
        self.table_root = storage.join(root, "table")
        self._checkpoint = storage.join(root, "checkpoint")
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.option(
            "checkpointLocation", self._checkpoint
        ).trigger(**self._trigger)


class AppendOnlyTable(StreamingTable):
    """Append-only sink for immutable rows. Spark's file sink commits each batch exactly once."""

    def read(self) -> DataFrame:
        """Return the rows from all committed batches."""
        return self.spark.read.schema(to_ddl(self.columns)).parquet(self.table_root)

    def _append(self, stream_df: DataFrame) -> StreamingQuery:
        return (
            self._writer(stream_df.select(*self.columns))
            .format("parquet")
            .start(self.table_root)
        )


class UpsertTable(StreamingTable):
    """Sink that upserts each batch into a bucketed table, so late rows can correct earlier results."""

    keys: tuple[str, ...]

    @property
    def table(self) -> BucketedTable:
        """The underlying bucketed table."""
        return BucketedTable(self.spark, self.table_root, self.columns, self.keys)

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self.table.read()

    def _merge(self, batch_id: int, batch_df: DataFrame) -> None:
        self.table.apply(batch_id, batch_df)

    def _upsert(self, stream_df: DataFrame) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.table.has_applied(batch_id):
                # The table already has this batch but the state store does not; a noop write commits the state.
                batch_df.write.format("noop").mode("append").save()
            else:
                with scratch_scope():
                    self._merge(batch_id, batch_df)

        return (
            self._writer(stream_df)
            .outputMode("update")
            .foreachBatch(process_batch)
            .start()
        )
