"""Session settings and the shared folders jobs write to.

Jobs cut long lineages by writing tables into the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster). When no folder is set and Spark
runs in local mode, as in tests, a fresh folder is made under the system temporary directory.
"""

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.licita.output.dir"


def use_utc(spark: SparkSession) -> None:
    """Jobs compare and store times in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local runs when it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="licita-checkpoints-"))
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``: under ``spark.licita.output.dir`` when set, else
    under the shared checkpoint folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or os.path.join(
        checkpoint_root(spark), "licita-jobs"
    )
    return os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}")


def python_workers_import_package(spark: SparkSession) -> None:
    """In local mode, let Python workers import this package from where the driver loaded it,
    whatever folder the driver runs in. On a cluster the package is installed on the executors
    or shipped with ``--py-files``."""
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = [p for p in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([root, *paths])


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there, cutting its
    lineage: later steps and recomputations after a lost executor start from the copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
