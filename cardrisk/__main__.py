"""Command line: run one job over a data folder and show or save its result.

    python -m cardrisk fraud_by_product /data/payments --show 20
    python -m cardrisk suspicious_customer_summary /data/payments --out /data/reports/summary
    python -m cardrisk --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cardrisk.plans import (
    evaluation,
    features,
    ingestion,
    monitoring,
    patterns,
    reports,
    requests,
    scoring,
    streams,
    training,
)

MODULES = [reports, patterns, evaluation, features, training, requests, scoring, ingestion, monitoring, streams]


def jobs() -> dict[str, object]:
    """Every public job f(spark, data_dir, ...) of the plan modules, by name."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cardrisk", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list:
        for name, fn in sorted(table.items()):
            doc = inspect.getdoc(fn) or ""
            print(f"{name:32s} {doc.splitlines()[0] if doc else ''}")
        return 0
    if args.job not in table or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    from pyspark.sql import SparkSession

    from cardrisk.session import RECOMMENDED_CONF, local_session

    if args.master:
        cores = args.master.strip("local[]")
        spark = local_session(cores=int(cores) if cores.isdigit() else 8)
    else:
        builder = SparkSession.builder.appName(f"cardrisk-{args.job}")
        for k, v in RECOMMENDED_CONF.items():
            builder = builder.config(k, v)
        spark = builder.getOrCreate()
    df = table[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
