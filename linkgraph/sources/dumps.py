"""Loading the link tables from the SQL text dumps in which wikis publish them.

A dump holds comments, a ``CREATE TABLE`` statement and ``INSERT`` statements of many rows, each on one line: line ends
within strings are escaped.  So Spark can cut a file at any line end and several tasks read it.
(A compressed dump is read by one task; unpack large ones first.)  The place of each column comes from the table definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgraph.sources.sinks import write_parquet
from linkgraph.sources.tables import LINK_TABLES, REQUIRED_COLUMNS, LinkTableError

#: Columns that are loaded where a dump has them: what the jobs require, and the namespace of linking pages.
DUMP_COLUMNS: dict[str, T.StructType] = {
    **REQUIRED_COLUMNS,
    "pagelinks": T.StructType([*REQUIRED_COLUMNS["pagelinks"].fields, T.StructField("pl_from_namespace", T.IntegerType())]),
}
_STRING = r"'(?:[^'\\]++|\\.)*+'"
_ROW = rf"(?s)\((?:[^'()]++|{_STRING})*+\)"
_FIELD = rf"(?s){_STRING}|[^,'()\s]++"
#: What stands for a character after a backslash; any other character stands for itself.
_ESCAPES = {"n": "\n", "r": "\r", "0": "\0", "t": "\t", "b": "\b", "Z": "\x1a"}


def _unescaped(text: Column) -> Column:
    """``text`` without its escapes.  Escaped backslashes are taken out first, so that each other one begins an escape."""

    def part(value: Column) -> Column:
        for letter, character in _ESCAPES.items():
            value = F.replace(value, F.lit("\\" + letter), F.lit(character))
        return F.replace(value, F.lit("\\"), F.lit(""))

    parts = F.transform(F.split(text, r"\\\\"), part)
    return F.when(F.instr(text, "\\") == 0, text).otherwise(F.array_join(parts, "\\"))


def _value(field: Column, kind: T.DataType) -> Column:
    bare = F.when(~field.startswith("'") & (F.upper(field) != "NULL"), field)
    quoted = F.when(field.startswith("'"), _unescaped(field.substr(F.lit(2), F.length(field) - 2)))
    return F.coalesce(quoted, bare).cast(kind)


def _column_names(lines: DataFrame) -> list[str]:
    """The columns in the table definition, in order; where several files have one, those of the first file."""
    own = lines.where(F.col("value").rlike(r"^\s*`[^`]+`\s")).select(
        F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at"), F.regexp_extract("value", "`([^`]+)`", 1).alias("name")
    )
    first = own.groupBy("file").agg(F.sort_array(F.collect_list(F.struct("at", "name"))).alias("names")).orderBy("file").first()
    return [n["name"] for n in first["names"]] if first else []


def read_dump(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """The rows of the dump files at ``path``, with ``columns`` by name and type; repeated rows stay.

    Fails with :class:`LinkTableError` if the definition lacks a column.  A ``NULL`` without quotes is null, with
    quotes it is text.
    """
    lines = spark.read.text(path, lineSep="\n")
    names = _column_names(lines)
    if missing := [c for c in columns.names if c not in names]:
        raise LinkTableError(f"the dump at {path!r} defines no column {', '.join(missing)}")
    rows = lines.where(F.col("value").startswith("INSERT INTO")).select(
        F.explode(F.regexp_extract_all(F.regexp_replace("value", r"^INSERT INTO `[^`]*` (\([^)]*\) )?VALUES", ""), F.lit(_ROW), 0)).alias("row")
    )
    fields = rows.select(F.explode(F.array(F.regexp_extract_all("row", F.lit(_FIELD), 0))).alias("fields"))
    return fields.select(*[_value(F.get("fields", names.index(f.name)), f.dataType).alias(f.name) for f in columns.fields])


def import_table_dumps(spark: SparkSession, dumps: dict[str, str], output_root: str) -> None:
    """Write each dump (table name to path) as a Parquet table under ``output_root``, replacing an earlier one."""
    for name, path in dumps.items():
        write_parquet(read_dump(spark, path, DUMP_COLUMNS[name]), f"{output_root.rstrip('/')}/{name}")


def dump_folders(dump_root: str) -> dict[str, str]:
    """The link tables' dumps under one folder, each file or folder named for its table."""
    return {name: f"{dump_root.rstrip('/')}/{name}.sql" for name in LINK_TABLES}
