"""Intermediate tables of one job, kept in the shared folder every executor can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from flowlab.session import scratch_dir, sql_conf


class Workspace:
    """Saves tables below ``spark.checkpoint.dir`` and removes those no longer needed.

    A saved table cuts lineage: a lost executor costs the tasks it ran, not the steps
    before the table. The shuffle files behind it are then of no more use and are deleted at
    once, not when Spark next collects garbage. Only folders that this object wrote are ever removed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_dir(spark, name)
        self._written: dict[str, list[str]] = {}

    def save(self, df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
        """Write ``df`` and return it as read back. A name may be used again; each use has its own folder."""
        paths = self._written.setdefault(name, [])
        path = f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"
        with sql_conf(self.spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
            df.write.option("compression", codec).parquet(path)
        paths.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, *names: str) -> None:
        for name in names:
            for written in self._written.pop(name, []):
                path = self.spark._jvm.org.apache.hadoop.fs.Path(written)
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
