"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Read and write times as UTC: the feeds' wall-clock times are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the one named by ``spark.checkpoint.dir``; the jobs never fall back
    on a machine-local folder, so a lost executor cannot lose written data.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/gridlake/{purpose}/{uuid.uuid4().hex}"


def _remove_folder(spark: SparkSession, path: str, *, at_exit: bool) -> None:
    """Delete a folder this run made, now or when the session's JVM ends."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if at_exit:
        files.deleteOnExit(folder)
    else:
        files.delete(folder, True)


class Stages:
    """Tables that one run of a job stores between its steps.

    ``store`` writes a table in the shared folder and reads it back, so later
    steps start from files that outlive any executor, and its input is
    computed once. Used as a context manager: on leaving, the tables are
    removed, except those stored with ``keep``, which a returned DataFrame
    still reads; they go when the session ends.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = run_folder(spark, f"stages/{purpose}")
        self._stored: list[str] = []
        self._count = 0

    def __enter__(self) -> "Stages":
        return self

    def __exit__(self, *_error) -> None:
        for path in self._stored:
            _remove_folder(self.spark, path, at_exit=False)

    def new_folder(self, *, keep: bool = False) -> str:
        """A path for one more table of this run, removed like the others."""
        self._count += 1
        path = f"{self.folder}-{self._count}"
        if keep:
            _remove_folder(self.spark, path, at_exit=True)
        else:
            self._stored.append(path)
        return path

    def store(self, df: DataFrame, *, keep: bool = False) -> DataFrame:
        path = self.new_folder(keep=keep)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep(self, df: DataFrame) -> DataFrame:
        return self.store(df, keep=True)


def cut_lineage(spark: SparkSession, df, purpose: str = "stage"):
    """Write ``df`` as a table in the shared folder and read it back.

    The rest of the job then starts from stored files rather than lineage,
    so it survives the loss of the executors that computed ``df``, and the
    input is computed once (an RDD checkpoint would compute it twice unless
    cached). The read-back table also carries exact size statistics.
    """
    return Stages(spark, purpose).keep(df)
