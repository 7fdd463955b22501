"""Run one job from the command line.

    python -m roadlens list
    python -m roadlens JOB DATA_DIR [--out FOLDER] [--show N]

``DATA_DIR`` holds accidents.parquet, casualties.parquet and vehicles.parquet. With
``--out`` the result is written there as Parquet (the folder must not exist); otherwise
the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from roadlens.plans import (
    case_files, categories, circumstances, completion, evaluation, exports, history, learning, modelling, next_year, profiles, quality, repair,
    severity, sites, tuning,
)

MODULES = (
    modelling, completion, severity, circumstances, sites, history, case_files, quality, repair, profiles, evaluation, categories,
    learning, tuning, next_year, exports,
)


def jobs() -> dict:
    """Every public ``job(spark, data_dir) -> DataFrame`` of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            if params[:2] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame", "DataFrame | None") and all(
                p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()
                if p.name not in ("spark", "data_dir")
            ):
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="roadlens", description="Run a roadlens job on a data folder.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error("give a job from 'list' and a data folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"roadlens-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
