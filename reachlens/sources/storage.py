"""Where jobs keep the tables they write.

Stored rollups, ingest outputs and checkpoints go under the shared folder the
cluster names in ``spark.checkpoint.dir``, so that every executor can read
them and a lost executor loses nothing.  Only when that setting is absent on
a local master (a laptop or a test) does the library pick a temporary folder
and set it as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def storage_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints of this session."""
    value = _configured_dir(spark)
    if value:
        return value
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    value = tempfile.mkdtemp(prefix="reachlens-")
    spark.sparkContext.setCheckpointDir(value)
    return spark.sparkContext.getCheckpointDir() or value


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the storage root for one run of one job."""
    return os.path.join(storage_root(spark), "reachlens", f"{name}-{uuid.uuid4().hex}")
