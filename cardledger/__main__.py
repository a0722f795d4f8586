"""Run one named report over a folder of tables and write its rows as Parquet.

    python -m cardledger variant_summary /data/cards /data/out/summary
    python -m cardledger search_variant_summary /data/cards /data/out/s --q "op01 016" --s crown
    python -m cardledger --list

The session comes from ``spark-submit`` or the environment; jobs that keep
state write below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cardledger import catalog


def reports() -> dict[str, object]:
    """Every public report of the catalog by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if fn.__module__ == catalog.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardledger", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("out", nargs="?", help="folder to write the report's rows to")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    for option in ("q", "s", "lo", "hi", "label", "as_of", "day", "root", "older", "newer"):
        parser.add_argument(f"--{option}", default=None)
    args = parser.parse_args(argv)
    found = reports()
    if args.list:
        for name in sorted(found):
            doc = (found[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if not (args.report and args.data_dir and args.out):
        parser.error("report, data_dir and out are required")
    if args.report not in found:
        parser.error(f"unknown report {args.report!r}")
    fn = found[args.report]
    accepted = inspect.signature(fn).parameters
    params = {k: v for k, v in vars(args).items() if k in accepted and v is not None and k != "data_dir"}

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cardledger {args.report}").getOrCreate()
    fn(spark, args.data_dir, **params).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
