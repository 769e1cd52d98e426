"""Session set-up and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the operators are designed around: adaptive execution for shuffle sizing and
# skewed joins, ANSI semantics, and UTC so dates never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "panelkpi", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# The JVM never compiles a method of more bytecodes than this; it interprets it for every row.
COMPILED_METHOD_LIMIT = "8000"
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


def keep_methods_compiled(spark: SparkSession) -> None:
    """Let Spark generate several small methods where one method for a whole stage would be interpreted.

    Rows of the panel are so wide that this halves the time of their stages.  A limit that the
    session sets itself is kept.
    """
    if spark.conf.get(METHOD_LIMIT, None) in (None, "65535"):  # Spark's default
        spark.conf.set(METHOD_LIMIT, COMPILED_METHOD_LIMIT)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without one gets a fresh folder of its own; on a cluster the
    setting is required, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running panelkpi jobs")
    local = tempfile.mkdtemp(prefix="panelkpi-checkpoint-")
    sc.setCheckpointDir(local)
    return local


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, under ``spark.panelkpi.outputDir`` or the checkpoint folder."""
    root = spark.conf.get("spark.panelkpi.outputDir", None) or f"{checkpoint_dir(spark)}/panelkpi-output"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
