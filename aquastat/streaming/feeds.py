"""Stream sources and an idempotent upsert sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, schema: StructType, path: str, base_path: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under `path` (a folder or a glob), read as a stream.

    Files are taken oldest first, so a feed written in arrival order is read
    in arrival order.
    """
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def table_stream(spark: SparkSession, schema: StructType, tables_dir: str, name: str) -> DataFrame:
    """One delivered table file of `tables_dir` read as a stream."""
    return file_stream(spark, schema, f"{tables_dir}/{name}.parque[t]", base_path=tables_dir)


class UpsertLog:
    """Sink for update-mode aggregates: each micro-batch's changed rows go to batch=<id>.

    A re-executed batch after a restart overwrites its own folder, so the sink
    is exactly-once together with the query checkpoint. The current table is
    the latest version of each key.
    """

    def __init__(self, path: str, keys: list[str]):
        self.path = path
        self.keys = keys

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def current(self, spark: SparkSession, schema: StructType) -> DataFrame:
        jvm = spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
            return spark.createDataFrame([], schema)
        log = spark.read.parquet(self.path)
        values = [c for c in schema.fieldNames() if c not in self.keys]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_available(df: DataFrame, sink: UpsertLog, checkpoint: str, mode: str = "update") -> None:
    """Processes everything available now, checkpointing to `checkpoint`, then stops."""
    query = (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink.write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
