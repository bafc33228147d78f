"""Where jobs keep the tables they write, and session defaults for local runs."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.trendforest.work.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for everything jobs write, the same in every session.

    It is the folder named by ``spark.checkpoint.dir``, which on a cluster must be shared
    storage, or else the one given to ``SparkContext.setCheckpointDir``.  Spark keeps each
    session's checkpoints in a subfolder of its own; written tables stay outside it, so a
    later session with the same settings finds them again.  Only a local session without
    either gets a private folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs need a shared folder for the tables they write"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trendforest-ckpt-"))
    return sc.getCheckpointDir().rstrip("/").rpartition("/")[0]


def work_dir(spark: SparkSession) -> str:
    """Root folder for written tables: ``spark.trendforest.work.dir`` or the shared folder."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark)}/trendforest"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder under the work folder, for rows that one call writes and reads back."""
    return f"{work_dir(spark)}/scratch/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the work folder and read it back.

    Cuts the lineage for one call: the rows are computed once, survive lost executors, and
    nothing stays in the session's cache that a later read of the same inputs could pick up.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(spark: SparkSession, name: str, *identity: object) -> str:
    """Stable path of a written table; the same inputs and parameters give the same path.

    Tables there are written and read with ``sources.versions``.
    """
    token = hashlib.sha1(repr(identity).encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/{name}/{token}"


def new_run(path: str) -> str:
    """A new folder under ``path`` for what this run writes there.

    Names ascend in time.  Nothing is deleted.
    """
    return f"{path.rstrip('/')}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def local_session(app_name: str = "trendforest", cores: int = 8, shuffle_partitions: int = 8):
    """A local session with the settings the library is tuned for (tests and examples)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()
