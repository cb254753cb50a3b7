"""Run a named batch query over a folder of line tables and write the result.

    python -m tidemark hot_items /data/lines /out/hot_items
    python -m tidemark --list

The output folder is replaced once the whole result has been written to the
shared checkpoint folder, so a query that fails leaves the old one as it was.
Spark settings come from the session
(``spark-submit`` options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect

from tidemark.plans import queries
from tidemark.session import run_dir


def available() -> dict:
    """Named batch queries: every public ``(spark, folder)`` function of
    :mod:`tidemark.plans.queries`."""
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the line tables")
    parser.add_argument("output", nargs="?", help="output folder, replaced if it exists")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    args = parser.parse_args(argv)
    names = available()
    if args.list:
        for name in sorted(names):
            print(f"{name}: {(inspect.getdoc(names[name]) or '').splitlines()[0]}")
        return 0
    if not (args.query and args.folder and args.output):
        parser.error("query, folder and output are required")
    if args.query not in names:
        parser.error(f"unknown query {args.query!r}; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tidemark-{args.query}").getOrCreate()
    result = names[args.query](spark, args.folder)
    staged = run_dir(spark, args.query)
    result.write.parquet(staged)
    result = spark.read.schema(result.schema).parquet(staged)
    result.write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
