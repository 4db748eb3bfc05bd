"""Structured Streaming jobs over link-change messages.

Messages arrive as Parquet files in a landing folder and are read with the
declared message schema (never inferred).  Every job keeps its progress in a
checkpoint location, so a stopped job resumes where it left off, and every
write is idempotent per micro-batch, so a batch replayed after a failure
neither loses nor repeats a message.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkgraph.functions.pairs import pair_key
from linkgraph.operators.resolve import join_links_to_targets, resolved_target_pages
from linkgraph.operators.revisions import utc_date
from linkgraph.operators.updates import (
    first_copies,
    link_decisions,
    normalised_action,
    usable_updates,
    validate_link_updates,
)
from linkgraph.sources.tables import LINK_UPDATE_SCHEMA, LinkTables
from linkgraph.session import checkpoint_dir, checkpointed
from linkgraph.streaming.link_store import bucket_of, merge_link_updates, present_links


def read_link_update_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Link-change messages from ``source_dir`` as a stream, with the declared schema.

    A micro-batch takes all files that have arrived, or ``files_per_batch`` at most.
    """
    reader = spark.readStream.schema(LINK_UPDATE_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _start(df: DataFrame, checkpoint_location: str, fn, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# --- exactly-once ingest ------------------------------------------------------

def ingest_link_updates(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_location: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Store each message once, unchanged, in a table partitioned by UTC ``event_date``.

    Within a batch the first copy of each ``update_id`` is kept; copies seen in
    earlier batches are removed with an anti-join against the stored ids of
    the same event dates (copies share their event time, so only those
    partitions are read) within the batch's id range (so Parquet row-group
    statistics skip the rest).  A replayed batch therefore appends nothing
    twice.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        firsts = first_copies(batch).withColumn("event_date", utc_date(F.col("event_time")))
        firsts = checkpointed(firsts)
        span = firsts.agg(
            F.collect_set("event_date").alias("dates"), F.min("update_id").alias("lo"), F.max("update_id").alias("hi")
        ).collect()[0]
        if not span["dates"]:
            return
        stored = _existing(spark, table_dir)
        if stored is not None:
            seen = stored.where(
                F.col("event_date").isin(span["dates"]) & F.col("update_id").between(span["lo"], span["hi"])
            ).select("update_id")
            firsts = firsts.join(seen, "update_id", "left_anti")
        cols = [f.name for f in LINK_UPDATE_SCHEMA.fields] + ["event_date"]
        firsts.select(*cols).write.mode("append").partitionBy("event_date").parquet(table_dir)

    checkpoint_dir(spark)
    return _start(read_link_update_stream(spark, source_dir, files_per_batch), checkpoint_location,
                  write_batch, available_now)


# --- link table kept current ----------------------------------------------------

def stream_link_state(
    spark: SparkSession, source_dir: str, store_path: str, checkpoint_location: str,
    quarantine_dir: str, buckets: int = 64, files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Merge every micro-batch of messages into the link store at ``store_path``.

    Unusable messages of each batch are written to ``quarantine_dir`` with
    their reasons, in a partition per batch id (overwritten on replay).  A copy of a
    message of an earlier batch is a duplicate: the ids of each batch are kept in
    the folder ``quarantine_dir`` + ``-ids``.
    """
    ids_dir = f"{quarantine_dir.rstrip('/')}-ids"

    def write_batch(rows: DataFrame, batch_id: int, path: str) -> None:
        (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        batch = checkpointed(batch)
        write_batch(batch.select("update_id").distinct(), batch_id, ids_dir)
        span = batch.agg(F.min("update_id"), F.max("update_id")).collect()[0]
        earlier = spark.read.schema("update_id long, batch_id long").parquet(ids_dir).where(
            (F.col("batch_id") < batch_id) & F.col("update_id").between(*span)
        ).select("update_id")
        copies = batch.join(earlier, "update_id", "left_semi").withColumn("reason", F.lit("duplicate"))
        rejected = validate_link_updates(batch.join(earlier, "update_id", "left_anti")).unionByName(copies)
        write_batch(rejected, batch_id, quarantine_dir)
        merge_link_updates(spark, store_path, batch, buckets)

    checkpoint_dir(spark)
    return _start(read_link_update_stream(spark, source_dir, files_per_batch), checkpoint_location,
                  merge_batch, available_now)


# --- mutual pairs kept current ----------------------------------------------------

def _pair_flags(links: DataFrame, targets: DataFrame, split_hot: bool = False) -> DataFrame:
    """Per unordered pair: whether the smaller id links to the larger, and the reverse."""
    if split_hot:
        joined = join_links_to_targets(links, targets)
    else:
        joined = links.join(targets, links["pl_target_id"] == targets["lt_id"])
    e = joined.select(
        F.col("pl_from").alias("s"), F.col("final_id").alias("t")
    ).where(F.col("s") != F.col("t"))
    lo, hi = pair_key("s", "t")
    return e.select(lo.alias("page_a"), hi.alias("page_b"), (F.col("s") < F.col("t")).alias("fwd")).groupBy(
        "page_a", "page_b"
    ).agg(F.max("fwd").alias("f"), F.max(~F.col("fwd")).alias("b"))


PAIR_STORE_SCHEMA = "page_a long, page_b long, present boolean, batch_id long, bucket int"
#: The batch that the first pairs are stored under, before all micro-batches.
FIRST_PAIRS = -1


def _pair_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PAIR_STORE_SCHEMA).parquet(path)


def _current_pairs(log: DataFrame) -> DataFrame:
    latest = log.groupBy("page_a", "page_b").agg(F.max_by("present", "batch_id").alias("present"))
    return latest.where("present").select("page_a", "page_b")


def read_pair_store(spark: SparkSession, path: str) -> DataFrame:
    """The mutual pairs (``page_a``, ``page_b``) as of the last micro-batch."""
    return _current_pairs(_pair_log(spark, path))


def pair_events(spark: SparkSession, path: str) -> DataFrame:
    """Pairs that each micro-batch ``added`` or ``removed``: (``page_a``, ``page_b``, ``change``, ``batch_id``)."""
    change = F.when(F.col("present"), "added").otherwise("removed").alias("change")
    return _pair_log(spark, path).where(F.col("batch_id") != FIRST_PAIRS).select("page_a", "page_b", change, "batch_id")


def _write_pairs(pairs: DataFrame, path: str, batch_id: int, buckets: int) -> None:
    """Write what one batch says of its pairs, in place of what a stopped attempt at that batch has written."""
    rows = pairs.select("page_a", "page_b", "present", F.lit(batch_id).cast("long").alias("batch_id"),
                        bucket_of(F.col("page_a"), buckets).alias("bucket"))
    (rows.hint("rebalance", F.col("bucket")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", "bucket").parquet(path))


def init_pair_store(spark: SparkSession, store_path: str, targets: DataFrame, pairs_path: str,
                    buckets: int = 64) -> None:
    """Write the mutual pairs of the current link store, partitioned by a bucket of ``page_a``."""
    flags = _pair_flags(present_links(spark, store_path), targets, split_hot=True)
    _write_pairs(flags.where(F.col("f") & F.col("b")).withColumn("present", F.lit(True)), pairs_path, FIRST_PAIRS, buckets)


def stream_mutual_pairs(
    spark: SparkSession, tables: LinkTables, source_dir: str, store_path: str, pairs_path: str,
    checkpoint_location: str, buckets: int = 64, files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the mutual-pair table at ``pairs_path`` equal to the mutual pairs of the link store.

    Each micro-batch is merged into the link store first.  Only pairs whose
    two pages had a link decided by the batch are re-evaluated: their links
    are read from the store buckets of those pages alone, resolved through the
    (static) link-target map, and compared with the pairs as of the batch before.
    The pairs added and removed are the only thing written, as a partition of
    the pair table for that batch; :func:`read_pair_store` gives the current pairs
    and :func:`pair_events` the changes.  A batch replayed after a stop derives the same
    changes again and replaces what its first attempt wrote of them.
    """
    checkpoint_dir(spark)
    targets = checkpointed(resolved_target_pages(tables.linktarget, tables.page, tables.redirect).select(
        "lt_id", "final_id"
    ))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = checkpointed(batch)
        # every link the batch decides, changed or not: a batch replayed after
        # its merge succeeded still re-derives the pairs it may have left stale
        touched = checkpointed(link_decisions(usable_updates(batch)).select("pl_from", "pl_target_id"))
        merge_link_updates(spark, store_path, batch, buckets)
        ends = touched.join(targets, touched["pl_target_id"] == targets["lt_id"]).select(
            F.col("pl_from").alias("s"), F.col("final_id").alias("t")
        ).where(F.col("s") != F.col("t"))
        lo, hi = pair_key("s", "t")
        affected = checkpointed(ends.select(lo.alias("page_a"), hi.alias("page_b")).distinct())
        pages = affected.select(F.explode(F.array("page_a", "page_b")).alias("pl_from")).distinct()
        link_buckets = [r[0] for r in pages.select(bucket_of(F.col("pl_from"), buckets)).distinct().collect()]
        if not link_buckets:
            return
        links = present_links(spark, store_path, link_buckets).join(pages, "pl_from", "left_semi")
        now = (
            _pair_flags(links, targets)
            .join(affected, ["page_a", "page_b"], "left_semi")
            .where(F.col("f") & F.col("b"))
            .select("page_a", "page_b")
        )
        pair_buckets = [r[0] for r in affected.select(bucket_of(F.col("page_a"), buckets)).distinct().collect()]
        log = _pair_log(spark, pairs_path).where(F.col("bucket").isin(pair_buckets) & (F.col("batch_id") < batch_id))
        before = _current_pairs(log.join(affected, ["page_a", "page_b"], "left_semi"))
        added = now.join(before, ["page_a", "page_b"], "left_anti").withColumn("present", F.lit(True))
        removed = before.join(now, ["page_a", "page_b"], "left_anti").withColumn("present", F.lit(False))
        _write_pairs(checkpointed(added.unionByName(removed)), pairs_path, batch_id, buckets)

    return _start(read_link_update_stream(spark, source_dir, files_per_batch), checkpoint_location,
                  on_batch, available_now)


# --- windowed counts ------------------------------------------------------------

def windowed_link_change_counts(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_location: str,
    delay: str = "3 days", files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Hourly insert and delete counts by event time, each window written once when it closes.

    The watermark trails the latest event time seen by ``delay``; a window
    is final, and appended to ``out_dir``, once the watermark passes its end.
    Redelivered copies are dropped by (``update_id``, ``event_time``), whose
    state the watermark also expires; the watermark trails by another hour, the
    length of a window, so that a late message is counted while its window is open.
    """
    msgs = read_link_update_stream(spark, source_dir, files_per_batch)
    usable = msgs.withColumn("action", normalised_action(F.col("action"))).where(
        F.col("action").isNotNull() & F.col("pl_target_id").isNotNull() & F.col("pl_from").isNotNull()
    )
    counted = (
        usable.withWatermark("event_time", f"{delay} 1 hour")
        .dropDuplicates(["update_id", "event_time"])
        .groupBy(F.window("event_time", "1 hour").alias("w"), "action")
        .agg(F.count(F.lit(1)).alias("n_changes"))
        .select(F.col("w.start").alias("window_start"), "action", "n_changes")
    )
    writer = (
        counted.writeStream.outputMode("append").format("parquet")
        .option("path", out_dir).option("checkpointLocation", checkpoint_location)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
