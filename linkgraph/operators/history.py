"""When links were present: periods from the link table and the changes made to it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.operators.updates import _USABLE, LINK_KEY, usable_updates


def link_history(pagelinks: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per link and unbroken period of presence: ``pl_from, pl_target_id, valid_from, valid_to``.

    ``valid_from`` is NULL for links of ``pagelinks``, ``valid_to`` for links that are still present.  Of several messages with
    the same event time the one with the largest ``update_id`` counts.  Messages that change nothing are passed
    over, so periods of a link neither overlap nor touch.

    Link rows are dealt to tasks by link once.  Both windows read the messages of a link in order and hold
    one row at a time, so a link may have any number of them.
    """
    initial = pagelinks.where(F.col("pl_from").isNotNull() & F.col("pl_target_id").isNotNull()).select(
        *LINK_KEY, F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("long").alias("update_id"), F.lit(True).alias("present")
    )
    messages = usable_updates(updates).select(
        *LINK_KEY, F.col("event_time").alias("at"), "update_id", (F.col("action") == "insert").alias("present")
    )
    states = initial.union(messages).repartition(*LINK_KEY).groupBy(*LINK_KEY, "at").agg(
        F.max(F.struct("update_id", "present"))["present"].alias("present")
    )
    of_link = Window.partitionBy(*LINK_KEY).orderBy(F.asc_nulls_first("at"))
    changes = states.withColumn("was", F.lag("present", 1, False).over(of_link)).where(F.col("present") != F.col("was"))
    periods = changes.withColumn("valid_to", F.lead("at").over(of_link)).where("present")
    return periods.select(*LINK_KEY, F.col("at").alias("valid_from"), "valid_to")


def links_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The links that were present at ``moment`` (a change at that very time has taken place)."""
    began = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))
    lasts = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))
    return history.where(began & lasts).select(*LINK_KEY)


# Reference SQL (DuckDB).  A link's state after each of its moments; periods are runs of equal states.
LINK_HISTORY_SQL = _USABLE + """,
states AS (
  SELECT DISTINCT pl_from, pl_target_id, NULL AS moment, TRUE AS present FROM pagelinks
  WHERE pl_from IS NOT NULL AND pl_target_id IS NOT NULL
  UNION ALL
  SELECT pl_from, pl_target_id, event_time, arg_max(action, update_id) = 'insert' FROM usable GROUP BY 1, 2, 3),
runs AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY pl_from, pl_target_id ORDER BY moment NULLS FIRST)
          - ROW_NUMBER() OVER (PARTITION BY pl_from, pl_target_id, present ORDER BY moment NULLS FIRST) AS run
  FROM states),
periods AS (
  SELECT pl_from, pl_target_id, CASE WHEN bool_and(moment IS NOT NULL) THEN MIN(moment) END AS valid_from, MAX(moment) AS latest
  FROM runs WHERE present GROUP BY pl_from, pl_target_id, run)
SELECT p.pl_from, p.pl_target_id, p.valid_from, MIN(s.moment) AS valid_to
FROM periods p LEFT JOIN states s ON s.pl_from = p.pl_from AND s.pl_target_id = p.pl_target_id AND NOT s.present
  AND (p.latest IS NULL OR s.moment > p.latest)
GROUP BY ALL"""
