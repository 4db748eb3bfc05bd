"""SQL dumps of the link tables; the rows and their odd titles are made up for the test."""

from __future__ import annotations

import os

import pytest

from linkgraph.sources.dumps import DUMP_COLUMNS, dump_folders, import_table_dumps, read_dump
from linkgraph.sources.tables import LinkTableError, scan_link_tables

HEAD = "-- a comment (with 'quotes'\nCREATE TABLE `page` (\n  `page_title` varbinary(255),\n  `page_id` int(8) unsigned NOT NULL,\n  `page_len` int,\n  `page_namespace` int,\n  PRIMARY KEY (`page_id`)\n);\n"
TITLES = [
    "A", "", "NULL", "null", " outer spaces ", "a,b", "(1,2),(3,4)", "');INSERT INTO `page` VALUES (9", "it's", '"q"', "\\", "\\\\", "\\n", "\\\n", "\\'", "'\\", "line\nend\r\0\x1a\ttab",
    "Ärger–é é 語😀", ";", "`x`", "--", "a\\0b", "'" * 200 + "\\" * 200, None,
]


def _quoted(title: str | None) -> str:
    if title is None:
        return "NULL"
    for raw, escaped in (("\\", "\\\\"), ("'", "\\'"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\0", "\\0"), ("\x1a", "\\Z")):
        title = title.replace(raw, escaped)
    return f"'{title}'"


def _statement(rows: list[tuple[int, str | None]]) -> str:
    return "INSERT INTO `page` VALUES " + ",".join(f"({_quoted(t)},{i},-1.5,{i % 3})" for i, t in rows) + ";\n"


def test_every_value_comes_back(spark, tmp_out):
    rows = list(enumerate(TITLES)) + [(0, "A"), (0, "A")]
    path = os.path.join(tmp_out, "page.sql")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(HEAD + _statement(rows[:9]) + _statement(rows[9:]).replace("VALUES", "(`page_title`, `page_id`, `page_len`, `page_namespace`) VALUES") + "/* end */\n")
    got = read_dump(spark, path, DUMP_COLUMNS["page"])
    assert got.schema.simpleString() == "struct<page_id:bigint,page_namespace:int,page_title:string>"
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(((i, i % 3, t) for i, t in rows), key=repr)


def test_one_large_file_is_read_by_several_tasks(spark, tmp_out):
    path = os.path.join(tmp_out, "page.sql")
    rows = [(i, TITLES[i % len(TITLES)]) for i in range(60_000)]
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(HEAD + "".join(_statement(rows[at : at + 300]) for at in range(0, len(rows), 300)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        got = read_dump(spark, path, DUMP_COLUMNS["page"])
        tasks = {r[0] for r in got.selectExpr("spark_partition_id()").distinct().collect()}
        assert len(tasks) > 4
        assert {(r.page_id, r.page_title) for r in got.collect()} == set(rows) and got.count() == len(rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_imported_tables_are_those_the_jobs_read(spark, tmp_out):
    dumps = dump_folders(tmp_out)
    for name, path in dumps.items():
        columns = DUMP_COLUMNS[name].fields
        definition = "".join(f"  `{f.name}` x,\n" for f in columns)
        with open(path, "w", encoding="utf-8") as file:
            file.write(f"CREATE TABLE `{name}` (\n{definition});\nINSERT INTO `{name}` VALUES ({','.join('7' for _ in columns)});\n")
    import_table_dumps(spark, dumps, f"{tmp_out}/tables")
    import_table_dumps(spark, dumps, f"{tmp_out}/tables")
    assert {r.table_name: r.n_rows for r in scan_link_tables(spark, f"{tmp_out}/tables").collect()} == dict.fromkeys(dumps, 1)
    with pytest.raises(LinkTableError, match="rd_from"):
        read_dump(spark, dumps["page"], DUMP_COLUMNS["redirect"])
