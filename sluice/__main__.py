"""Run one job from the command line, e.g. under ``spark-submit``.

    python -m sluice JOB TABLES_FOLDER [--out PATH] [--format parquet|json|csv|orc] [--param KEY=VALUE ...]
    python -m sluice --list

The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit`` settings
(master, executors, ``spark.checkpoint.dir``) apply. With ``--out`` the result is written
there (replacing it); without, its row count and schema are printed. ``--param`` passes
keyword arguments to the job, such as ``date=20260309 hour=14`` or ``k=5``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from sluice import runs


def jobs() -> dict:
    """Every job of :mod:`sluice.runs`: public functions taking ``(spark, root, ...)``."""
    out = {}
    for name, fn in vars(runs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != runs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def describe(name: str, fn) -> str:
    """First docstring line of the job, or of the plan function it runs."""
    from sluice.plans import calls, classifier, fraud, network, requests, whitelist

    doc = inspect.getdoc(fn)
    for module in (whitelist, requests, calls, fraud, network, classifier):
        if doc:
            break
        target = getattr(module, name, None) or getattr(module, f"run_{name}", None)
        doc = inspect.getdoc(target) if target is not None else None
    return doc.splitlines()[0] if doc else ""


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sluice", description="Run one sluice job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            print(f"{name}\t{describe(name, available[name])}")
        return 0
    if args.job not in available or not args.tables:
        parser.error(f"give a job ({', '.join(sorted(available))}) and a tables folder")
    kwargs = dict(p.split("=", 1) for p in args.param)
    kwargs = {k: _value(v) if k not in ("date", "hour", "day") else v for k, v in kwargs.items()}

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"sluice-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        print(f"{result.count()} rows")
        result.printSchema()
    return 0


if __name__ == "__main__":
    sys.exit(main())
