"""Session helpers: where jobs put intermediate and output data.

Jobs that write (quarantine, exports, keyed-table snapshots, stream state)
use the shared folder the cluster names in ``spark.checkpoint.dir``. Only a
local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a temporary one only for local runs."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="newsframe-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the work root."""
    return f"{work_root(spark)}/newsframe/{name}/{uuid.uuid4().hex}"


def build_local_session(app: str = "newsframe", cores: str = "*", shuffle_partitions: int = 8,
                        driver_memory: str = "8g") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, adaptive execution, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def materialize(df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and continue from that table.

    Used where a multi-branch plan would otherwise recompute an expensive
    input (parsing, feature extraction) once per branch. The saved table
    cuts the lineage, so it also survives the loss of the executors that
    computed it. Parquet keeps it columnar and compressed, unlike an RDD
    checkpoint of serialised rows. The table is deleted when the application
    ends, since results that read it may be used until then. ``schema`` says
    how to read the columns, where that differs from how they were written.
    """
    spark = df.sparkSession
    path = run_dir(spark, "materialized")
    df.write.parquet(path)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(location)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)
