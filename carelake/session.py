"""Session helpers: recommended settings and the shared scratch location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for; adaptive execution coalesces small
# shuffle partitions and splits skewed ones at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "carelake") -> SparkSession:
    """A session with the recommended settings (the web UI stays off)."""
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, named by `spark.checkpoint.dir`.

    When the setting is absent on a local session (tests, a laptop), a fresh
    folder is created and set; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="carelake-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of `job`."""
    return f"{shared_dir(spark)}/carelake/{job}/{uuid.uuid4().hex}"


DATABASE_URL_CONF = "spark.carelake.jdbc.url"


def database_url(spark: SparkSession) -> str | None:
    """JDBC URL of the warehouse database: `spark.carelake.jdbc.url`.

    Without that setting, a local session uses an embedded in-memory Derby
    database inside its own process (no server, no port), which lives as long
    as the session. On a cluster each executor would open an empty database
    of its own, so there is none: loads then go to CSV.
    """
    url = spark.conf.get(DATABASE_URL_CONF, None)
    if url or not spark.sparkContext.master.startswith("local"):
        return url
    return "jdbc:derby:memory:carelake;create=true"
