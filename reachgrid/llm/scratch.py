"""Intermediate tables of one job, in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reachgrid.session import checkpoint_dir

#: Spark's setting for deleting shuffle files when a query has ended.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Writes a job's intermediate tables as Parquet under ``spark.checkpoint.dir``.

    A written table cuts the lineage: if an executor is lost, later stages read
    the table again and nothing before it is recomputed. Every job has a folder
    of its own, so jobs never see each other's tables.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        """Folder for output ``name`` of this job."""
        self._made.add(name)
        return f"{self.root}/{name}"

    @contextmanager
    def freed_shuffles(self) -> Iterator[None]:
        """Shuffle files of queries that run in this block go when the query has ended."""
        before = self.spark.conf.get(_FREE_SHUFFLES, "false")
        self.spark.conf.set(_FREE_SHUFFLES, "true")
        try:
            yield
        finally:
            self.spark.conf.set(_FREE_SHUFFLES, before)

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the written table; the shuffle files behind it go at once."""
        path = self.path(name)
        with self.freed_shuffles():
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote and that nothing reads any more."""
        for name in names:
            if name in self._made:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self._made.discard(name)
