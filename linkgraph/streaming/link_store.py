"""A link table that link-change messages are merged into by appending.

Layout: Parquet partitioned by ``bucket`` = hash of ``pl_from`` modulo a fixed
bucket count.  Each row is one decision about one link: ``present``, the
namespace, and the event time and id of the message that decided it (NULL for
links loaded from ``pagelinks``).  Readers take the latest decision of each link.
Deletions are rows with ``present`` false, so that a late message older than
the deletion cannot bring the link back.

A merge reads only the buckets its messages touch and appends the decisions that
are newer than the stored ones; no stored row is ever rewritten or deleted.  A
merge that stops half-way leaves the store valid, and running it again adds what
is missing.  Replaying messages that were merged writes nothing.
:func:`compact_link_store` writes a copy without superseded decisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators.updates import LINK_KEY, current_links, link_decisions, usable_updates
from linkgraph.session import checkpointed

STORE_COLUMNS = [
    "pl_from", "pl_target_id", "pl_from_namespace", "present", "decided_time", "decided_update_id", "bucket",
]
STORE_SCHEMA = (
    "pl_from long, pl_target_id long, pl_from_namespace int, present boolean, "
    "decided_time timestamp, decided_update_id long, bucket int"
)


def bucket_of(col: F.Column, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def init_link_store(pagelinks: DataFrame, path: str, buckets: int = 64) -> None:
    """Write the links of ``pagelinks`` as the initial store at ``path``."""
    links = current_links(pagelinks).select(
        *LINK_KEY,
        F.col("pl_from_namespace").cast("int").alias("pl_from_namespace"),
        F.lit(True).alias("present"),
        F.lit(None).cast("timestamp").alias("decided_time"),
        F.lit(None).cast("long").alias("decided_update_id"),
        bucket_of(F.col("pl_from"), buckets).alias("bucket"),
    )
    write_buckets(links, path, "errorifexists")


def write_buckets(rows: DataFrame, path: str, mode: str) -> None:
    """Write ``rows`` by ``bucket``; adaptive execution spreads a large bucket over several tasks."""
    rows.hint("rebalance", F.col("bucket")).write.mode(mode).partitionBy("bucket").parquet(path)


def read_store(spark: SparkSession, path: str, buckets: list[int] | None = None) -> DataFrame:
    """The latest decision of each link, in the given buckets or all."""
    rows = spark.read.schema(STORE_SCHEMA).parquet(path)
    if buckets is not None:
        rows = rows.where(F.col("bucket").isin(buckets))
    latest = F.max(F.struct("decided_time", "decided_update_id", "present", "pl_from_namespace", "bucket"))
    return rows.groupBy(*LINK_KEY).agg(latest.alias("d")).select(*LINK_KEY, "d.*").select(*STORE_COLUMNS)


def present_links(spark: SparkSession, path: str, buckets: list[int] | None = None) -> DataFrame:
    """The current link set, in the given buckets or all: one row per present link."""
    return read_store(spark, path, buckets).where(F.col("present")).select(*LINK_KEY, "pl_from_namespace")


def compact_link_store(spark: SparkSession, path: str, new_path: str) -> None:
    """Write the latest decisions of the store at ``path`` to a new store, for readers to be switched to."""
    write_buckets(read_store(spark, path), new_path, "errorifexists")


def merge_link_updates(spark: SparkSession, path: str, updates: DataFrame, buckets: int = 64) -> DataFrame:
    """Merge ``updates`` into the store at ``path``; return the links whose state changed.

    The returned frame (``pl_from``, ``pl_target_id``, ``was_present``,
    ``present``) is materialised in the checkpoint folder, so callers can use
    it after the store has grown.
    """
    dec = link_decisions(usable_updates(updates)).withColumn("bucket", bucket_of(F.col("pl_from"), buckets))
    dec = checkpointed(dec)
    touched = [r[0] for r in dec.select("bucket").distinct().collect()]
    cur = read_store(spark, path, touched).select(
        *LINK_KEY,
        F.col("present").alias("was_present"),
        F.struct("decided_time", "decided_update_id").alias("was_decided"),
    )
    newer = F.col("was_decided").isNull() | (F.struct("decided_time", "decided_update_id") > F.col("was_decided"))
    new = checkpointed(dec.join(cur, LINK_KEY, "left").where(newer).withColumn(
        "was_present", F.coalesce("was_present", F.lit(False))
    ))
    if not new.isEmpty():
        write_buckets(new.select(*STORE_COLUMNS), path, "append")
    return new.where(F.col("was_present") != F.col("present")).select(*LINK_KEY, "was_present", "present")
