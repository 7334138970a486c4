"""Run one job from the command line.

    spark-submit --py-files salesmart.zip salesmart/__main__.py JOB SOURCE_DIR \\
        [--output PATH] [--show N] [--param name=value ...]
    python -m salesmart JOB SOURCE_DIR ...

``JOB`` is any function of ``salesmart.plans.jobs`` (``sales_summary``,
``run_etl``, ``geo_rollup_all_levels``, ...). Parameters are parsed as
integers, booleans or ``None`` when they look like one and passed as text
otherwise (dates are ISO text). With ``--output`` the result is written as
Parquet; otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from salesmart.plans import jobs


def _value(text: str):
    lowered = text.lower()
    if lowered in ("none", "null"):
        return None
    if lowered in ("true", "false"):
        return lowered == "true"
    try:
        return int(text)
    except ValueError:
        return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="salesmart", description="Run one warehouse job.")
    parser.add_argument("job", help="job name, e.g. sales_summary")
    parser.add_argument("source_dir", help="folder with one <table>.parquet per source table")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    args = parser.parse_args(argv)

    job = getattr(jobs, args.job, None)
    if job is None or not inspect.isfunction(job) or args.job.startswith("_"):
        parser.error(f"unknown job {args.job!r}")
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"salesmart-{args.job}").getOrCreate()
    result = job(spark, args.source_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
