"""Command line: run one query on a folder of tables.

    python -m draftscope QUERY --tables DIR [--out PATH] [--format parquet|json|csv] [--show N]

``--out`` writes the result; otherwise the first ``--show`` rows are printed.
``python -m draftscope --list`` prints the query names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from draftscope.plans import exports, heroes, items, matches, payloads, predictions, roles, steps, teams
from draftscope.streaming import jobs as streams

QUERY_MODULES = (heroes, items, matches, teams, payloads, exports, roles, predictions, steps, streams)


def _queries() -> dict:
    found = {}
    for module in QUERY_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "tables_dir") and code.co_argcount == 2:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="draftscope", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("--tables", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    queries = _queries()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or not args.tables:
        parser.error("need a known query name and --tables")
    spark = SparkSession.builder.appName(f"draftscope {args.query}").getOrCreate()
    result = queries[args.query](spark, args.tables)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
