"""Writing tables: full overwrite, read back so later steps start from the stored rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from reachgrid.session import checkpoint_dir


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                    read_back: bool = True) -> DataFrame | None:
    """Replace the Parquet table at ``path`` with ``df``; return it as read back.

    Reading back cuts the lineage: later steps reuse the stored rows instead of
    recomputing them, and a lost executor only loses work since the write.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if not read_back:
        return None
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else \
        df.sparkSession.read.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a new folder and return it as read back.

    Spark then knows its size, so it broadcasts a small table and splits the hot
    keys of a join with a large one. It does neither for a join with an aggregate
    on the same key, whose shuffle it reuses.
    """
    return overwrite_table(df, f"{checkpoint_dir(df.sparkSession)}/reachgrid_tables/steps/{name}-{uuid.uuid4().hex}")


@contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """An intermediate table that is read several times and deleted at the end of the block."""
    spark, path = df.sparkSession, f"{checkpoint_dir(df.sparkSession)}/reachgrid_tables/steps/{name}-{uuid.uuid4().hex}"
    try:
        yield overwrite_table(df, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
