"""Run one registry job from the command line and write its result.

    python -m cadastra list
    python -m cadastra <job> <registry_folder> <output_path> [--format parquet|csv]

The registry folder holds ``<table>.parquet`` for the six tables.  The output
is written with Spark's writers (many files, in parallel); the session's
``spark.checkpoint.dir`` must name a shared folder for jobs that checkpoint
or export files.  Under ``spark-submit`` the cluster settings come from the
submit command; run directly, a local session is started.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from cadastra.plans import jobs
from cadastra.session import RECOMMENDED_CONF


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cadastra", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("registry", nargs="?", help="folder with <table>.parquet files")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.job == "list":
        for name, fn in sorted(known.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in known or not args.registry or not args.output:
        parser.error("give a known job, a registry folder and an output path")
    builder = SparkSession.builder.appName(f"cadastra-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = known[args.job](spark, args.registry)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
