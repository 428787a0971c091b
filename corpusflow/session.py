"""Spark session and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Documents that a Python worker holds at a time.
ARROW_ROWS = 1_000


def get_spark(
    master: str | None = None,
    app_name: str = "corpusflow",
    checkpoint_dir: str | None = None,
    conf: dict | None = None,
) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    ``checkpoint_dir`` is only used when the cluster has not named a
    ``spark.checkpoint.dir`` of its own.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir or checkpoint_root(spark):
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if any."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Makes ``DataFrame.checkpoint`` usable, keeping a folder the cluster set.

    Without ``spark.checkpoint.dir`` the ``fallback`` is used; a session with
    a local master (one machine, as in tests) may also use a new temporary
    folder. A cluster session without a shared folder raises.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if fallback is None:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir is not set; pass a shared folder")
            fallback = tempfile.mkdtemp(prefix="corpusflow-checkpoints-")
        root = fallback
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/corpusflow/{name}-{uuid.uuid4().hex}"


def cut_lineage(df):
    """``df`` written to the checkpoint folder, with its plan cut there.

    The rows are cached first so that writing the checkpoint does not compute
    them a second time; the cache is released once the checkpoint exists.
    """
    cached = df.persist()
    saved = cached.checkpoint()
    cached.unpersist()
    return saved


def short_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with the session set to hand at most ``ARROW_ROWS`` rows at a time to
    Python workers: whole texts make the default of 10,000 rows a heavy batch."""
    conf, key = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key)) <= ARROW_ROWS:
        conf.set(key, ARROW_ROWS)
    return docs
