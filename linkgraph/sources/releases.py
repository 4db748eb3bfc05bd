"""Publishing several result tables as one.

A folder of releases has two slots.  A new release is written to the slot that readers don't use, and counts from the
moment a row with its number is added to the table ``published``.  So readers see all tables of one run or all of another,
and a run that stops half-way changes nothing for them; the next one writes the same slot anew.
The release before the current one stays for readers that are still at it, until the next run replaces it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.sources.sinks import write_parquet

SLOTS = 2


def current_release(spark: SparkSession, folder: str) -> int:
    """The number of the last release that was published to ``folder``, 0 if there is none."""
    try:
        published = spark.read.schema("release long").parquet(f"{folder.rstrip('/')}/published")
        return published.agg(F.max("release")).first()[0] or 0
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def table_path(folder: str, release: int, name: str) -> str:
    return f"{folder.rstrip('/')}/slot-{release % SLOTS}/{name}"


def publish(spark: SparkSession, folder: str, tables: dict[str, Callable[[Callable[[str], DataFrame]], DataFrame]]) -> int:
    """Write all ``tables`` as the next release and return its number.

    Each table is a function that gets a reader of the tables written before it, by name, and returns the rows.
    """
    release = current_release(spark, folder) + 1

    def written(name: str) -> DataFrame:
        return spark.read.parquet(table_path(folder, release, name))

    for name, build in tables.items():
        write_parquet(build(written), table_path(folder, release, name))
    spark.range(1).select(F.lit(release).cast("long").alias("release")).write.mode("append").parquet(f"{folder.rstrip('/')}/published")
    return release


def read_release(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of the current release in ``folder``."""
    release = current_release(spark, folder)
    if not release:
        raise ValueError(f"nothing is published in {folder!r}")
    return spark.read.parquet(table_path(folder, release, name))
