"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carelake.session import shared_dir


def stored(rows: DataFrame) -> DataFrame:
    """`rows`, computed once and kept in the cluster's checkpoint folder.

    Later reads take the stored rows, also after executors were lost. Spark removes
    the files with the DataFrame when `spark.cleaner.referenceTracking.cleanCheckpoints`
    is on.
    """
    shared_dir(rows.sparkSession)  # names a folder where a local session has none
    return rows.checkpoint()
