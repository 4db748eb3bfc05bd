"""Writing results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to ``path``, replacing what an earlier run left there.

    Spark's file committer publishes task output only when the whole job
    commits and marks completion with ``_SUCCESS``; an overwrite first clears the
    folder, so a rerun after a failed or stopped run leaves exactly one
    complete copy.  Nothing is sorted or coalesced: each task writes its own
    files in parallel.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
