"""Session settings and the shared folder for checkpoints and written tables.

Jobs cut long lineage by writing tables, and keep these and their stores
below the folder the cluster names in ``spark.checkpoint.dir``.  The setting
is read from the session; only a local session without it gets a private
folder, so tests and single-machine runs work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings that keep plans adaptive and shuffles sized to the data.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ledgermatch") -> SparkSession:
    """A session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set from spark.checkpoint.dir.

    A local session without the setting gets a fresh private folder; a cluster
    session without it is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgermatch-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")


def work_path(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint root for one run of a writing job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a plan that starts there.

    It is stored as a Parquet table: rows take a fraction of the space that
    ``DataFrame.checkpoint()`` gives them, and readers scan only their columns.
    """
    return written(df, "rows")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back, so that each reader scans only the columns it needs."""
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def written_by(df: DataFrame, name: str, column: str) -> DataFrame:
    """Like ``written``, with rows of equal ``column`` kept together, so that joins on it don't shuffle the table again."""
    spark = df.sparkSession
    path = work_path(spark, name)
    table = f"{name}_{path.rsplit('-', 1)[-1]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, column).option("compression", "zstd").option("path", path).saveAsTable(table)
    return spark.table(table)


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there yet; any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
