"""Starting file-stream queries and running them over what has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from clickweave import schema
from clickweave.session import checkpoint_root, dataset_tag
from clickweave.sinks.warehouse import read_or_empty

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream_path(data_dir: str, name: str = "visit_actions") -> str:
    """A path the file stream source accepts for ``<data_dir>/<name>.parquet``,
    whether that is one file or a folder of part files: the last character is
    written as a one-letter class, which makes the path a pattern whose parent
    folder is the stream's base."""
    return f"{data_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def action_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw action log as a stream, files taken in arrival order."""
    reader = spark.readStream.schema(schema.VISIT_ACTIONS).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_checkpoint(spark: SparkSession, data_dir: str, tables: str, query: str) -> str:
    """The checkpoint folder of one streaming query, under the cluster's
    shared ``spark.checkpoint.dir``. It is named after both the source folder
    and the output location: a checkpoint records what was written where, so
    the same source feeding another output starts its own."""
    return f"{checkpoint_root(spark)}/clickweave_{dataset_tag(data_dir)}/streams/{dataset_tag(tables)}/{query}"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, with
    incremental checkpoints) unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has arrived, then stop. Rerunning resumes from
    the checkpoint and only takes files not yet processed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def batch_table(spark: SparkSession, location: str, schema_: StructType, partition: str = "batch_id") -> DataFrame:
    """A table written per batch, read without its batch partition column."""
    return read_or_empty(spark, location, schema_).drop(partition)


def with_batch(frame: DataFrame, batch_id: int) -> DataFrame:
    return frame.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
