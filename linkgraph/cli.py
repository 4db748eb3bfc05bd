"""Command line for submitted runs.

    spark-submit --py-files linkgraph.zip submit_job.py mutual_page_pairs INPUT_ROOT OUTPUT_DIR

runs the named query over the tables under ``INPUT_ROOT`` and writes the
result as Parquet to ``OUTPUT_DIR``, replacing an earlier output.  Any query
of :mod:`linkgraph.jobs` can be named; ``--list`` prints them.  Jobs that write
folders of their own take these as further arguments:

    ... run_validate_link_tables INPUT_ROOT OUTPUT_DIR --set quarantine_dir=DIR --set clean_dir=DIR
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from linkgraph import jobs
from linkgraph.session import build_session
from linkgraph.sources.sinks import write_parquet


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def further_arguments(job: Callable, settings: list[str]) -> dict[str, str | int]:
    """The arguments of ``job`` after the session and the input root, from ``NAME=VALUE`` texts."""
    known = dict(list(inspect.signature(job).parameters.items())[2:])
    given = dict(s.partition("=")[::2] for s in settings)
    if unknown := given.keys() - known.keys():
        raise ValueError(f"{job.__name__} has no argument {', '.join(sorted(unknown))}")
    if missing := [n for n, p in known.items() if p.default is p.empty and n not in given]:
        raise ValueError(f"{job.__name__} also needs --set for {', '.join(missing)}")
    return {n: int(v) if isinstance(known[n].default, int) else v for n, v in given.items()}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linkgraph", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name, e.g. mutual_page_pairs")
    parser.add_argument("input_root", nargs="?", help="folder holding one dataset per table")
    parser.add_argument("output_dir", nargs="?", help="folder to write the result to")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="settings",
                        help="a further argument of the job; can be repeated")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    queries = available()
    if args.list:
        for name, fn in sorted(queries.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.query and args.input_root and args.output_dir):
        parser.error("query, input_root and output_dir are required")
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; use --list")
    try:
        further = further_arguments(queries[args.query], args.settings)
    except ValueError as e:
        parser.error(str(e))
    spark = build_session(f"linkgraph-{args.query}")
    write_parquet(queries[args.query](spark, args.input_root, **further), args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
