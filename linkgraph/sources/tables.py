"""Reading the wiki link tables.

Each table lives in its own Parquet dataset under one input root
(``<root>/page``, ``<root>/redirect`` ...; a ``.parquet`` suffix is accepted).
Only the columns the jobs need are required; extra columns are allowed and are
pruned by Catalyst before the scan, so they cost nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Required columns of each link table, with the types the jobs rely on.
REQUIRED_COLUMNS: dict[str, T.StructType] = {
    "page": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("page_namespace", T.IntegerType()),
        T.StructField("page_title", T.StringType()),
    ]),
    "redirect": T.StructType([
        T.StructField("rd_from", T.LongType()),
        T.StructField("rd_namespace", T.IntegerType()),
        T.StructField("rd_title", T.StringType()),
    ]),
    "linktarget": T.StructType([
        T.StructField("lt_id", T.LongType()),
        T.StructField("lt_namespace", T.IntegerType()),
        T.StructField("lt_title", T.StringType()),
    ]),
    "pagelinks": T.StructType([
        T.StructField("pl_from", T.LongType()),
        T.StructField("pl_target_id", T.LongType()),
    ]),
}

LINK_TABLES = ("page", "redirect", "linktarget", "pagelinks")
OPTIONAL_TABLES = ("articles",)

#: Declared schema of a link-change message (never inferred from the data).
LINK_UPDATE_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("pl_from", T.LongType()),
    T.StructField("pl_from_namespace", T.IntegerType()),
    T.StructField("lt_namespace", T.IntegerType()),
    T.StructField("lt_title", T.StringType()),
    T.StructField("pl_target_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("rev_id", T.LongType()),
])


class LinkTableError(ValueError):
    """A required link table or column is missing or has the wrong type."""


def find_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The table at ``root/name`` or ``root/name.parquet``, or None when neither exists.

    Spark's own reader looks for the path, so any file system that the session
    can read will do (local, HDFS, object storage).
    """
    base = root.rstrip("/")
    for path in (f"{base}/{name}", f"{base}/{name}.parquet"):
        try:
            return spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return None


def check_columns(name: str, df: DataFrame, required: T.StructType) -> None:
    """Raise :class:`LinkTableError` unless ``df`` has every required column and type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    for fld in required.fields:
        if fld.name not in have:
            raise LinkTableError(f"table {name!r} lacks required column {fld.name!r}")
        if have[fld.name] != fld.dataType:
            raise LinkTableError(
                f"table {name!r} column {fld.name!r} has type "
                f"{have[fld.name].simpleString()}, expected {fld.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root``, checking required columns when it has any."""
    df = find_table(spark, root, name)
    if df is None:
        raise LinkTableError(f"table {name!r} not found under {root!r}")
    if name in REQUIRED_COLUMNS:
        check_columns(name, df, REQUIRED_COLUMNS[name])
    return df


@dataclass
class LinkTables:
    """The four link tables, plus the optional revision export."""

    page: DataFrame
    redirect: DataFrame
    linktarget: DataFrame
    pagelinks: DataFrame
    articles: DataFrame | None = None
    extra: dict[str, DataFrame] = field(default_factory=dict)

    def frames(self) -> dict[str, DataFrame]:
        out = {n: getattr(self, n) for n in LINK_TABLES}
        if self.articles is not None:
            out["articles"] = self.articles
        out.update(self.extra)
        return out


def read_link_tables(spark: SparkSession, root: str) -> LinkTables:
    """Read ``page``, ``redirect``, ``linktarget``, ``pagelinks`` and, when present, ``articles``."""
    frames = {n: read_table(spark, root, n) for n in LINK_TABLES}
    return LinkTables(articles=find_table(spark, root, "articles"), **frames)


def scan_link_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows and file-schema columns of every link table present under ``root``.

    Fails with :class:`LinkTableError` for a missing or mistyped required table
    or column; an absent ``articles`` table is simply not reported.  The counts
    run as one job: each table contributes a one-row aggregate.
    """
    tables = read_link_tables(spark, root)
    parts = []
    for name, df in tables.frames().items():
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                F.col("n_rows"),
                F.lit(len(df.schema.fields)).cast("int").alias("n_columns"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
