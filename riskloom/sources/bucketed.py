"""Parquet tables bucketed and sorted by a join key, so joins can scan them without a shuffle.

Spark keeps bucketing metadata only in its catalog. Each table is registered as an external table under a unique
temporary name while it is written or opened; dropping the catalog entry leaves the data files in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.execution import create_literal_df
from riskloom.functions.sql import literal, quote
from riskloom.sources.workspace import Workspace

ROWS_PER_BUCKET = 10_000_000
# Spark's limit on the number of buckets.
MAX_BUCKETS = 100_000


def write_bucketed(
    df: DataFrame, key: str, workspace: Workspace, num_buckets: int | None = None
) -> None:
    """Write ``df`` bucketed by ``key``. The default bucket count scales with row count, with at least one per core."""
    spark = workspace.spark
    num_buckets = num_buckets or min(
        max(df.count() // ROWS_PER_BUCKET, spark.sparkContext.defaultParallelism),
        MAX_BUCKETS,
    )
    with _temp_table_name(spark) as table_name:
        writer = (
            df.repartition(num_buckets, quote(key))
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(
            table_name, "parquet", path=workspace.path("rows"), compression="zstd"
        )
    metadata = [(df.schema.toDDL(), key, num_buckets)]
    workspace.write(
        "layout",
        create_literal_df(spark, metadata, "columns string, key string, buckets int"),
    )


def read_bucketed(workspace: Workspace) -> DataFrame:
    schema_ddl, key, num_buckets = workspace.read("layout").first()
    bucket_spec = f"CLUSTERED BY ({quote(key)}) SORTED BY ({quote(key)}) INTO {num_buckets} BUCKETS"
    with _temp_table_name(workspace.spark) as table_name:
        location = literal(workspace.path("rows"))
        workspace.spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_spec} LOCATION {location}"
        )
        return workspace.spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"riskloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
