"""Where the jobs put their output tables.

``FolderStore`` keeps each table as Parquet folders under one root (by
default in the cluster's shared folder); ``JdbcStore`` replaces tables in a
relational database. Both replace a table whole, so rerunning a job over the
same input leaves the same rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import shared_root


class FolderStore:
    """Tables as Parquet folders ``<root>/<name>/version-<number>``.

    Replacing a table writes a new version; readers take the newest complete
    one. So a job that fails half-way leaves the table as it was, and a
    DataFrame read before stays valid. Older versions are never removed here.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def shared(cls, spark: SparkSession, name: str) -> "FolderStore":
        """A store under the shared folder, one per job name."""
        return cls(spark, f"{shared_root(spark)}/gridlake/tables/{name}")

    @classmethod
    def of_input(cls, spark: SparkSession, folder: str) -> "FolderStore":
        """A store under the shared folder for the tables made from ``folder``,
        so that runs over other inputs never mix into them."""
        return cls.shared(spark, hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16])

    def _versions(self, name: str, mark: str = "") -> list[int]:
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}/version-*{mark}")
        files = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration())
        paths = [str(status.getPath()) for status in files.globStatus(pattern) or []]
        return [int(path.removesuffix(mark).rpartition("-")[2]) for path in paths]

    def path(self, name: str) -> str | None:
        """The folder of the newest complete version; None before the first."""
        complete = self._versions(name, "/_SUCCESS")
        return f"{self.root}/{name}/version-{max(complete)}" if complete else None

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored rows."""
        path = f"{self.root}/{name}/version-{max(self._versions(name), default=0) + 1}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str) -> DataFrame | None:
        """The stored rows, or None before the first write."""
        path = self.path(name)
        return self.spark.read.parquet(path) if path else None

    def merge(self, name: str, rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
        """Merge ``rows`` into table ``name``: per ``key`` the first row in
        ``order`` stays. Merging the same rows again changes nothing."""
        stored = self.read(name)
        both = rows if stored is None else stored.unionByName(rows)
        rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
        return self.replace(name, both.withColumn("_rank", rank).where("_rank = 1").drop("_rank"))


class JdbcStore:
    """Tables in a database reached over JDBC.

    ``replace`` overwrites the table. With ``keep_types`` the existing table
    is truncated rather than dropped, so declared column types survive;
    otherwise it is recreated from the DataFrame's schema. ``batch_size`` and
    ``partitions`` bound the insert batches and the number of parallel
    connections.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict | None = None,
        *,
        keep_types: bool = False,
        batch_size: int = 10_000,
        partitions: int | None = None,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.keep_types = keep_types
        self.batch_size = batch_size
        self.partitions = partitions

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        writer = (
            df.write.format("jdbc")
            .mode("overwrite")
            .option("url", self.url)
            .option("dbtable", name)
            .option("batchsize", str(self.batch_size))
            .option("truncate", "true" if self.keep_types else "false")
            .options(**self.properties)
        )
        if self.partitions:
            writer = writer.option("numPartitions", str(self.partitions))
        writer.save()
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .option("url", self.url)
            .option("dbtable", name)
            .options(**self.properties)
            .load()
        )
