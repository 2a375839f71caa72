"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for the loan-book jobs. Adaptive execution re-plans joins and
# partition counts from runtime sizes; UTC keeps timestamps stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "loanbook",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    The cluster names it in `spark.checkpoint.dir`. A session that runs on this machine
    alone may leave it unset: it then gets a temporary folder, made once. Any other
    session must name one, since executors can't read each other's local folders.
    """
    context = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not value:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder that all executors share")
        value = tempfile.mkdtemp(prefix="loanbook-")
        context.setCheckpointDir(value)
    return value.rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder in the shared folder for one run of a writing job."""
    return f"{checkpoint_dir(spark)}/loanbook-output/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in whatever file system it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
