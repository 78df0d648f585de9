"""Command line: run a whole job or a table query with spark-submit.

Examples::

    spark-submit -m tristat build-model --tables /data/tables --out hdfs:///runs/r1
    spark-submit -m tristat query context_top_k --tables /data/tables --out hdfs:///reports/top3
    python -m tristat list

``build-model`` and ``build-model-staged`` write the counts, ``N.txt`` and the
sorted model file under ``--out``; ``query`` writes the query's result as
Parquet at ``--out`` (failing if it exists).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tristat.plans import model_jobs, over_tables
from tristat.sources.tables import read_table
from tristat.streaming import jobs as streaming_jobs


def table_queries() -> dict:
    """Every query function of (spark, base_dir), by name."""
    found = {}
    for module in (over_tables, streaming_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = inspect.signature(fn).parameters
            required = [p for p, v in params.items() if v.default is inspect.Parameter.empty]
            if required == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tristat", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for cmd in ("build-model", "build-model-staged", "count-folds"):
        p = sub.add_parser(cmd)
        p.add_argument("--tables", required=True, help="folder holding gram_lines.parquet")
        p.add_argument("--out", required=True, help="new output folder")
        p.add_argument("--seed", type=int, default=42)
        p.add_argument("--parts", action="store_true", help="write the model as ordered part files")
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--out", required=True)
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(table_queries()):
            print(name)
        return
    spark = SparkSession.builder.appName(f"tristat {args.command}").getOrCreate()
    if args.command == "query":
        table_queries()[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.out)
        return
    lines = read_table(spark, args.tables, "gram_lines")
    if args.command == "count-folds":
        model_jobs.count_trigram_folds(lines, args.out, args.seed)
    elif args.command == "build-model":
        model_jobs.build_trigram_model(lines, args.out, args.seed, single_file=not args.parts)
    else:
        model_jobs.build_trigram_model_staged(lines, args.out, args.seed, single_file=not args.parts)


if __name__ == "__main__":
    main()
