"""Session settings and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """All times in this library are UTC; pin the session zone before planning."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster names this folder; it must be visible to every executor. On a
    cluster an unset folder is an error, so that no job falls back to
    machine-local disk. A local-mode session (one machine, as in tests) without
    the setting gets a fresh folder of its own, recorded in the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints and work tables"
            )
        import tempfile

        root = tempfile.mkdtemp(prefix="strata-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext at the session's checkpoint folder and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/strata-work/{name}-{uuid.uuid4().hex[:12]}"


def write_work_table(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` written once to the shared work folder and read back, with its path.

    Cuts the lineage: later stages reread files that every executor sees, so a
    lost executor costs its own tasks only.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def drop_work_table(spark: SparkSession, path: str) -> None:
    """Delete a table that :func:`write_work_table` made in this run."""
    root = f"{checkpoint_root(spark)}/strata-work/"
    if not path.startswith(root):
        raise ValueError(f"{path} is not a work table of this session")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
