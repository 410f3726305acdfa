"""Spark settings this library is designed for.

``recommended_settings`` returns the configuration to pass to
``SparkSession.builder`` (or ``spark-submit --conf``) for a cluster with
``cores`` task slots.  Nothing in the library sets these itself: sessions
belong to their callers.
"""

from __future__ import annotations


def recommended_settings(cores: int, checkpoint_dir: str | None = None) -> dict[str, str]:
    """Settings for running the rollups and audience queries on ``cores`` task slots.

    - adaptive execution re-plans joins at run time from real sizes (so only
      measured-small sides are broadcast), coalesces small shuffle partitions
      and splits skewed join partitions;
    - about three shuffle partitions per core before coalescing, each aimed at
      128 MB after it, keep reducer input within executor memory;
    - 128 MB input splits give large logs far more map tasks than cores, so
      sketches are built map-side in parallel;
    - a task keeps up to 4,096 groups' sketches in memory before it sorts its rows
      instead (Spark's own limit of 128 is below the number of segments or ads); a full
      sketch takes up to 64 KB while it is built, so that is 256 MB a task at most;
    - the checkpoint folder must be shared storage: stored rollups, ingest
      outputs and streaming checkpoints are written under it.
    """
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(1, 3 * cores)),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
        "spark.sql.session.timeZone": "UTC",
    }
    if checkpoint_dir:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    return settings
