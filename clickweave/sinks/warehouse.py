"""Where derived tables of a source folder live, and how they are replaced.

Each source folder gets its own folder in the session's warehouse
(``spark.sql.warehouse.dir``), named after the source, so tables derived from
different sources never mix. Day-partitioned tables are replaced partition by
partition: Spark's dynamic partition overwrite swaps in the days a run wrote
at job commit and leaves the other days alone.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweave.session import dataset_tag, warehouse_root


def database_for(spark: SparkSession, data_dir: str) -> str:
    return f"{warehouse_root(spark)}/clickweave_{dataset_tag(data_dir)}"


def overwrite_partitions(frame: DataFrame, location: str, *partition_columns: str) -> None:
    """Write ``frame`` partitioned by these columns, replacing only the
    partitions that it has rows for."""
    (
        frame.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
        .parquet(location)
    )


def overwrite_table(frame: DataFrame, location: str) -> None:
    frame.write.mode("overwrite").parquet(location)


def read_partitioned(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """A partitioned table read with its declared schema, columns in schema
    order (Spark appends partition columns last otherwise)."""
    return spark.read.schema(schema).parquet(location).select(*[F.col(f.name) for f in schema.fields])


def read_or_empty(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """As ``read_partitioned``; a table not written yet reads as empty."""
    try:
        return read_partitioned(spark, location, schema)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
