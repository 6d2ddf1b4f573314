"""Session defaults and the shared folders that jobs write to.

Jobs never invent machine-local scratch space.  Lineage cuts go to the
cluster's ``spark.checkpoint.dir``; tables written by the ready-made jobs go
under ``spark.quarry.output.dir`` or, when that is unset, the SQL warehouse folder.
Both settings are read from the running session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.quarry.output.dir"
TABLES_DIR_CONF = "spark.quarry.tables.dir"


def build_session(master: str = "local[*]", app_name: str = "quarry", **conf: str) -> SparkSession:
    """Create or return a session with settings suited to these jobs."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder the session names in ``spark.checkpoint.dir``.

    Only when the session names none (as in local tests) is one set, under
    the output folder, which lives on the same storage as the job's tables.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        # Remote sessions have no context; checkpoint() reads the setting.
        if not configured:
            configured = f"{output_root(spark)}/quarry/_checkpoints"
            spark.conf.set("spark.checkpoint.dir", configured)
        return configured
    current = context.getCheckpointDir()
    if current:
        return current
    context.setCheckpointDir(configured or f"{output_root(spark)}/quarry/_checkpoints")
    return context.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which ready-made jobs keep their tables."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{output_root(spark)}/quarry/{job}/run-{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, job: str) -> str:
    """Folder of a job that continues its earlier runs: ``job`` under
    ``spark.quarry.tables.dir``, or a fresh folder when that is unset."""
    configured = spark.conf.get(TABLES_DIR_CONF, None)
    return f"{configured.rstrip('/')}/{job}" if configured else new_run_dir(spark, job)
