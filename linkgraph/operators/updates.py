"""Link-change messages: validation, merging into the link table, and reports.

A message inserts or deletes one link (``pl_from``, ``pl_target_id``).  It is
*usable* when it is the first copy of its ``update_id``, its action is
``insert`` or ``delete`` after trimming and ignoring case, and it names a
target id.  For every link the usable message with the latest ``event_time``
(then the largest ``update_id``) decides whether the link exists; the order in
which messages arrive does not matter, so late messages are merged correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.operators.revisions import utc_date, utc_hour_start

LINK_KEY = ["pl_from", "pl_target_id"]


def normalised_action(action: F.Column) -> F.Column:
    """``insert``/``delete`` after trimming and lower-casing, else NULL."""
    a = F.lower(F.regexp_replace(action, r"^\s+|\s+$", ""))
    return F.when(a.isin("insert", "delete"), a)


def first_copies(updates: DataFrame) -> DataFrame:
    """One row per ``update_id``: the first to arrive (smallest ``ingest_time``).

    Copies of a message are exact, so any deterministic choice is the same
    row; ``min`` over a struct led by ``ingest_time`` is a partial aggregate.
    """
    rest = [c for c in updates.columns if c not in ("update_id", "ingest_time")]
    best = updates.groupBy("update_id").agg(F.min(F.struct("ingest_time", *rest)).alias("m"))
    return best.select("update_id", *[F.col("m." + c).alias(c) for c in ["ingest_time", *rest]])


def usable_updates(updates: DataFrame) -> DataFrame:
    """Usable messages with ``action`` normalised to lower case."""
    firsts = first_copies(updates)
    return (
        firsts.withColumn("action", normalised_action(F.col("action")))
        .where(F.col("action").isNotNull() & F.col("pl_target_id").isNotNull() & F.col("pl_from").isNotNull())
    )


def link_decisions(usable: DataFrame) -> DataFrame:
    """Per link: the deciding message's ``event_time``, ``update_id``, action and namespace."""
    return usable.groupBy(*LINK_KEY).agg(
        F.max(
            F.struct(
                "event_time",
                "update_id",
                (F.col("action") == "insert").alias("present"),
                "pl_from_namespace",
            )
        ).alias("d")
    ).select(
        *LINK_KEY,
        F.col("d.present").alias("present"),
        F.col("d.pl_from_namespace").alias("pl_from_namespace"),
        F.col("d.event_time").alias("decided_time"),
        F.col("d.update_id").alias("decided_update_id"),
    )


def current_links(pagelinks: DataFrame) -> DataFrame:
    """Distinct links of ``pagelinks`` (NULL sources are not links), with one namespace each."""
    return (
        pagelinks.where(F.col("pl_from").isNotNull() & F.col("pl_target_id").isNotNull())
        .groupBy(*LINK_KEY)
        .agg(F.min("pl_from_namespace").alias("pl_from_namespace"))
    )


def apply_link_updates(pagelinks: DataFrame, updates: DataFrame) -> DataFrame:
    """The link set after the week of changes: one row per present link.

    Both sides are keyed by the link, so the full outer join reuses the
    partitioning of the de-duplicating aggregate on ``pagelinks``.
    """
    cur = current_links(pagelinks).select(
        *LINK_KEY, F.col("pl_from_namespace").alias("_ns0"), F.lit(True).alias("_in_cur")
    )
    dec = link_decisions(usable_updates(updates))
    joined = cur.join(dec, LINK_KEY, "full")
    present = F.coalesce(F.col("present"), F.col("_in_cur"))
    ns = F.when(F.col("present"), F.col("pl_from_namespace")).otherwise(F.col("_ns0"))
    return joined.where(present).select(*LINK_KEY, ns.cast("int").alias("pl_from_namespace"))


def validate_link_updates(updates: DataFrame) -> DataFrame:
    """Messages that cannot be applied, one row per (message copy, reason).

    Columns: every message column plus ``reason`` in ``duplicate``,
    ``bad_action``, ``no_target_id``.  Later copies of an ``update_id`` (by
    arrival) are ``duplicate``; the other reasons are judged on first copies.
    """
    ranked = updates.withColumn(
        "_copy", F.row_number().over(Window.partitionBy("update_id").orderBy("ingest_time"))
    )
    dup = ranked.where(F.col("_copy") > 1).withColumn("reason", F.lit("duplicate"))
    firsts = ranked.where(F.col("_copy") == 1)
    bad = firsts.where(normalised_action(F.col("action")).isNull()).withColumn("reason", F.lit("bad_action"))
    notarget = firsts.where(F.col("pl_target_id").isNull()).withColumn("reason", F.lit("no_target_id"))
    return dup.unionByName(bad).unionByName(notarget).drop("_copy")


def rejected_messages(updates: DataFrame) -> DataFrame:
    """Every message that is not usable, once, with its ``reasons``; all copies but the first are ``duplicate``."""
    copy = F.row_number().over(Window.partitionBy("update_id").orderBy("ingest_time"))
    reasons = F.when(F.col("_copy") > 1, F.array(F.lit("duplicate"))).otherwise(
        F.array_compact(F.array(
            F.when(normalised_action(F.col("action")).isNull(), "bad_action"),
            F.when(F.col("pl_target_id").isNull(), "no_target_id"),
            F.when(F.col("pl_from").isNull(), "no_source"),
        ))
    )
    return updates.withColumn("_copy", copy).withColumn("reasons", reasons).drop("_copy").where(F.size("reasons") > 0)


def rejection_counts(rejected: DataFrame) -> DataFrame:
    """Rejected messages counted per reason."""
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("n_messages"))


def late_link_updates(updates: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per UTC event date: messages, messages later than ``late_seconds``, largest delay."""
    firsts = first_copies(updates)
    delay = (F.unix_micros("ingest_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return firsts.select(utc_date(F.col("event_time")).alias("event_date"), delay.alias("d")).groupBy(
        "event_date"
    ).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("d") > late_seconds, F.lit(1))).alias("n_late"),
        F.max("d").cast("double").alias("max_delay_seconds"),
    )


def busiest_pages_per_hour(updates: DataFrame, k: int = 3) -> DataFrame:
    """Per UTC hour of event time, the pages with the most usable messages (rank <= ``k``).

    Counts per (hour, page) come from a partial aggregate; ranking then runs
    per hour over one row per active page, never over raw messages.
    """
    counts = usable_updates(updates).groupBy(
        utc_hour_start(F.col("event_time")).alias("window_start"), "pl_from"
    ).agg(F.count(F.lit(1)).alias("n_changes"))
    w = Window.partitionBy("window_start").orderBy(F.desc("n_changes"))
    ranked = counts.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("window_start", "pl_from", "n_changes", "rank")


def link_churn_per_page(pagelinks: DataFrame, updates: DataFrame) -> DataFrame:
    """Per page with usable messages: inserts, deletes, and links before and after the week."""
    usable = usable_updates(updates)
    msgs = usable.groupBy("pl_from").agg(
        F.count(F.when(F.col("action") == "insert", F.lit(1))).alias("n_inserts"),
        F.count(F.when(F.col("action") == "delete", F.lit(1))).alias("n_deletes"),
    )
    pages = msgs.select("pl_from")
    before = (
        current_links(pagelinks.join(pages, "pl_from", "left_semi"))
        .groupBy("pl_from").agg(F.count(F.lit(1)).alias("links_before"))
    )
    after = (
        apply_link_updates(pagelinks.join(pages, "pl_from", "left_semi"), updates.join(pages, "pl_from", "left_semi"))
        .groupBy("pl_from").agg(F.count(F.lit(1)).alias("links_after"))
    )
    out = msgs.join(before, "pl_from", "left").join(after, "pl_from", "left")
    lb = F.coalesce("links_before", F.lit(0)).cast("long")
    la = F.coalesce("links_after", F.lit(0)).cast("long")
    return out.select(
        "pl_from", "n_inserts", "n_deletes", lb.alias("links_before"), la.alias("links_after"),
        (la - lb).alias("net_change"),
    )


def undone_link_insertions(updates: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Insert/delete message pairs on the same link with the delete 0 < dt <= ``within_seconds`` later.

    A range join on event time: both sides are keyed by the link plus a time
    bucket of ``within_seconds``; each insert looks in its own bucket and the
    next, so the join stays an equi-join and no link's whole history is paired.
    """
    usable = usable_updates(updates).select(*LINK_KEY, "update_id", "action", "event_time")
    micros = F.unix_micros("event_time")
    width = within_seconds * 1_000_000
    ins = usable.where(F.col("action") == "insert").select(
        *LINK_KEY, F.col("update_id").alias("insert_update_id"), micros.alias("t_i"),
        F.explode(F.array(F.floor(micros / width), F.floor(micros / width) + 1)).alias("bucket"),
    )
    dels = usable.where(F.col("action") == "delete").select(
        *LINK_KEY, F.col("update_id").alias("delete_update_id"), micros.alias("t_d"),
        F.floor(micros / width).alias("bucket"),
    )
    pairs = ins.join(dels, LINK_KEY + ["bucket"], "inner").where(
        (F.col("t_d") > F.col("t_i")) & (F.col("t_d") - F.col("t_i") <= width)
    )
    return pairs.select(
        *LINK_KEY, "insert_update_id", "delete_update_id",
        ((F.col("t_d") - F.col("t_i")) / F.lit(1_000_000.0)).cast("double").alias("seconds_between"),
    )


def link_target_title_history(updates: DataFrame) -> DataFrame:
    """Per linked (namespace, title) in the link changes: first and last change, and how many.

    Counts first copies of messages with a valid action and a title;
    ``n_without_target_id`` counts those whose target had no id yet, a sign of
    a newly linked (red) title.  One partial aggregate per title.
    """
    msgs = first_copies(updates).withColumn("action", normalised_action(F.col("action"))).where(
        F.col("action").isNotNull() & F.col("lt_title").isNotNull()
    )
    return msgs.groupBy(F.col("lt_namespace").alias("namespace"), F.col("lt_title").alias("title")).agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("n_messages"),
        F.countDistinct("pl_from").alias("n_pages"),
        F.count(F.when(F.col("pl_target_id").isNull(), F.lit(1))).alias("n_without_target_id"),
    )


# Reference SQL (DuckDB; the session time zone is UTC).
_USABLE = """
WITH firsts AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY update_id ORDER BY ingest_time) AS rn
                 FROM link_updates) WHERE rn = 1),
usable AS (
  SELECT update_id, event_time, ingest_time, pl_from, pl_from_namespace, pl_target_id,
         lower(regexp_replace(action, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS action
  FROM firsts
  WHERE lower(regexp_replace(action, '^[[:space:]]+|[[:space:]]+$', '', 'g')) IN ('insert', 'delete') AND pl_target_id IS NOT NULL AND pl_from IS NOT NULL)
"""

_APPLIED = _USABLE + """,
dec AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY pl_from, pl_target_id
                                              ORDER BY event_time DESC, update_id DESC) AS k
                 FROM usable) WHERE k = 1),
cur AS (SELECT pl_from, pl_target_id, MIN(pl_from_namespace) AS pl_from_namespace FROM pagelinks
        WHERE pl_from IS NOT NULL AND pl_target_id IS NOT NULL GROUP BY 1, 2),
applied AS (
  SELECT pl_from, pl_target_id, pl_from_namespace FROM cur
  WHERE NOT EXISTS (SELECT 1 FROM dec WHERE dec.pl_from = cur.pl_from
                    AND dec.pl_target_id = cur.pl_target_id)
  UNION ALL
  SELECT pl_from, pl_target_id, pl_from_namespace FROM dec WHERE action = 'insert')
"""

APPLY_LINK_UPDATES_SQL = _APPLIED + """
SELECT pl_from, pl_target_id, pl_from_namespace FROM applied"""

VALIDATE_LINK_UPDATES_SQL = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY update_id ORDER BY ingest_time) AS rn FROM link_updates),
r AS (
  SELECT 'duplicate' AS reason FROM ranked WHERE rn > 1
  UNION ALL SELECT 'bad_action' FROM ranked
    WHERE rn = 1 AND (action IS NULL OR lower(regexp_replace(action, '^[[:space:]]+|[[:space:]]+$', '', 'g')) NOT IN ('insert', 'delete'))
  UNION ALL SELECT 'no_target_id' FROM ranked WHERE rn = 1 AND pl_target_id IS NULL)
SELECT reason, COUNT(*) AS n_messages FROM r GROUP BY reason"""

LATE_LINK_UPDATES_SQL = """
WITH firsts AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY update_id ORDER BY ingest_time) AS rn
                 FROM link_updates) WHERE rn = 1)
SELECT CAST(event_time AS DATE) AS event_date, COUNT(*) AS n_messages,
  COUNT(*) FILTER (WHERE epoch_us(ingest_time) - epoch_us(event_time) > 3600000000) AS n_late,
  MAX((epoch_us(ingest_time) - epoch_us(event_time)) / 1000000.0)::DOUBLE AS max_delay_seconds
FROM firsts GROUP BY 1"""

BUSIEST_PAGES_PER_HOUR_SQL = _USABLE + """
SELECT window_start, pl_from, n_changes, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT date_trunc('hour', event_time) AS window_start, pl_from, COUNT(*) AS n_changes,
    RANK() OVER (PARTITION BY date_trunc('hour', event_time) ORDER BY COUNT(*) DESC) AS rnk
  FROM usable GROUP BY 1, 2) WHERE rnk <= 3"""

LINK_CHURN_PER_PAGE_SQL = _APPLIED + """,
m AS (SELECT pl_from, COUNT(*) FILTER (WHERE action = 'insert') AS n_inserts,
        COUNT(*) FILTER (WHERE action = 'delete') AS n_deletes FROM usable GROUP BY pl_from),
b AS (SELECT pl_from, COUNT(*) AS n FROM cur GROUP BY pl_from),
a AS (SELECT pl_from, COUNT(*) AS n FROM applied GROUP BY pl_from)
SELECT m.pl_from, m.n_inserts, m.n_deletes, COALESCE(b.n, 0) AS links_before,
  COALESCE(a.n, 0) AS links_after, COALESCE(a.n, 0) - COALESCE(b.n, 0) AS net_change
FROM m LEFT JOIN b ON b.pl_from = m.pl_from LEFT JOIN a ON a.pl_from = m.pl_from"""

UNDONE_LINK_INSERTIONS_SQL = _USABLE + """
SELECT i.pl_from, i.pl_target_id, i.update_id AS insert_update_id, d.update_id AS delete_update_id,
  ((epoch_us(d.event_time) - epoch_us(i.event_time)) / 1000000.0)::DOUBLE AS seconds_between
FROM usable i JOIN usable d
  ON i.pl_from = d.pl_from AND i.pl_target_id = d.pl_target_id
WHERE i.action = 'insert' AND d.action = 'delete'
  AND epoch_us(d.event_time) > epoch_us(i.event_time)
  AND epoch_us(d.event_time) - epoch_us(i.event_time) <= 600000000"""

LINK_TARGET_TITLE_HISTORY_SQL = """
WITH firsts AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY update_id ORDER BY ingest_time) AS rn
                 FROM link_updates) WHERE rn = 1)
SELECT lt_namespace AS namespace, lt_title AS title, MIN(event_time) AS first_seen,
  MAX(event_time) AS last_seen, COUNT(*) AS n_messages, COUNT(DISTINCT pl_from) AS n_pages,
  COUNT(*) FILTER (WHERE pl_target_id IS NULL) AS n_without_target_id
FROM firsts
WHERE lower(regexp_replace(action, '^[[:space:]]+|[[:space:]]+$', '', 'g')) IN ('insert', 'delete') AND lt_title IS NOT NULL
GROUP BY 1, 2"""
