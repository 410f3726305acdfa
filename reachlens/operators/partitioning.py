"""Partitioning of under-split inputs before CPU-heavy aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame


def input_partitions(df: DataFrame) -> int:
    """Number of partitions (map tasks) ``df`` is read as.

    Call it on an input that has not been shuffled yet (a scan, possibly
    filtered, projected or exploded): for such a plan it only lists and
    splits files.  On a plan that contains a shuffle, adaptive execution
    would run that shuffle to answer.
    """
    return df.rdd.getNumPartitions()


def _parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame, key: str, partitions: int | None = None) -> tuple[DataFrame, int]:
    """Hash-partition an under-split input over every core, by ``key``.

    Returns the DataFrame to aggregate and the number of map tasks that will
    feed the aggregation.  Sketch building is CPU-bound and runs in the tasks
    that read the input.  A large log arrives in far more splits than there
    are cores and is left alone; an input read as fewer partitions than the
    cluster's parallelism (a single large file or row group) would build all
    its sketches in a few tasks.  Spreading it costs a shuffle of the whole input
    and puts all rows of one key in one task, so callers must ask for it.  Partitioning by the
    counted id keeps each id's rows together, so the partial sketches hold
    disjoint ids.  ``partitions`` is the input's partition count if known.
    """
    n = input_partitions(df) if partitions is None else partitions
    target = _parallelism(df)
    if n >= target:
        return df, n
    return df.repartition(target, key), target
