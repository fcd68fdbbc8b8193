"""Spark session settings and the shared work folder.

Every job here is plain DataFrame code, so the only session settings that
matter are the ones that change results or plan quality:

* ``spark.sql.session.timeZone=UTC`` so timestamps print as the UTC instants
  the feeds carry (all date and hour arithmetic below is written to be
  independent of it anyway);
* ``spark.sql.variant.allowDuplicateKeys=true`` so a JSON object with a key
  written twice keeps the last value, as common JSON decoders do, instead of
  failing the parse;
* adaptive execution, so shuffle partition counts and skewed joins are
  re-planned from runtime sizes.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings that the parsing functions rely on; applied by :func:`configure`.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}

#: Settings recommended for every job (plan quality only).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that results depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "veloledger",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.update(REQUIRED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local-mode session without one gets a fresh temporary folder (tests and
    single-machine runs); a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="veloledger-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """Path of a new sub-folder of the shared checkpoint root for one run; writers create it."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Later steps then start from files that every executor sees, so losing an
    executor never repeats the work before this point. The folder lives as
    long as the checkpoint folder does.
    """
    spark = df.sparkSession
    folder = work_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
