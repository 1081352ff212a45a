"""Run one job from the command line: ``python -m tillroll JOB DATA_DIR [--out PATH] [--format F] [--show N]``.

The job runs on the tables in DATA_DIR and its result is either written to
PATH (replacing it) or shown. The Spark session is whatever
``spark-submit`` or the environment configures.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tillroll.plans import jobs


def job_names() -> list[str]:
    """Every public job of ``tillroll.plans.jobs`` that takes (spark, data_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description="Run one retail analytics job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding invoice_lines.parquet and the other tables")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tillroll-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True).option("escape", '"')
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
