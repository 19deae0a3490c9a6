"""Run one job from the command line.

    python -m wordloom JOB DATA_DIR [--show N] [--output PATH] [--master URL]

JOB is the name of a job in ``wordloom.plans`` (for example
``similar_documents_top10``); DATA_DIR holds the corpus tables as
``<name>.parquet``. The result is shown, or written as Parquet to PATH.
``python -m wordloom --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

PLAN_MODULES = ("hashed", "vocab", "text_stats", "crawl", "searches", "pairs", "approx", "models")


def jobs() -> dict:
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"wordloom.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            public = not fname.startswith("_")
            if public and fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"]:
                found[fname] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m wordloom", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:36s} {doc}")
        return
    builder = SparkSession.builder.appName(f"wordloom {args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=80)
    spark.stop()


if __name__ == "__main__":
    main()
