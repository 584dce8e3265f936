"""Shared pieces of the streaming jobs: file-table streams and idempotent batch writes.

Each streaming job writes every micro-batch into its own ``batch_id``
partition with dynamic partition overwrite.  A batch that is replayed after
a failure or a restart on the same checkpoint therefore replaces its own
output instead of adding to it, and batches already committed in the
checkpoint are never run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                file_glob: str | None = None, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (optionally only those matching a glob)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def write_batch(df: DataFrame, batch_id: int, folder: str, partition_by: tuple[str, ...] = (),
                compression: str = "zstd") -> None:
    """Write one micro-batch into ``folder`` under its batch partition, replacing a replay."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", compression)
     .partitionBy(*partition_by, BATCH).parquet(folder))


def run_available(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def read_batches(spark: SparkSession, folder: str, schema: T.StructType,
                 partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Everything written by ``write_batch`` into ``folder``, with its batch id."""
    extra = [T.StructField(p, T.StringType()) for p in partition_by if p not in schema.names]
    full = T.StructType(list(schema.fields) + extra + [T.StructField(BATCH, T.LongType())])
    return spark.read.schema(full).option("basePath", folder).parquet(folder)
