"""Command-line runner for the jobs of the package.

Every query module exposes its jobs as ``run_<name>(spark, data_dir)``; the
runner finds them by that name, so a new job needs no registration here.

    python -m racelens list
    python -m racelens run top_dnf_rate /data/export --show 20
    python -m racelens run driver_season_summary /data/export --out /shared/reports/summary

``--out`` writes the result as CSV files with a header row (the folder must
not exist); without it the first ``--show`` rows are printed.  Jobs that
write tables themselves (the loader, the year layout, the streaming job,
the export) write under the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from .operators import (audit, championship, constructors, drivers, forecast, leadership, pace, races, ratings,
                        results, season_points, standings, timing)
from .plans import catalog, layout, season_summary
from .session import build_session
from .sources import export, loader
from .streaming import live_points

MODULES: tuple[ModuleType, ...] = (
    loader, catalog, export, results, drivers, constructors, races, timing, leadership, pace,
    championship, season_points, standings, ratings, audit, forecast, season_summary, layout, live_points)

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every ``run_<name>`` function of the query modules, by ``<name>``."""
    found = {}
    for module in MODULES:
        for attr, fn in vars(module).items():
            if attr.startswith("run_") and inspect.isfunction(fn) and fn.__module__ == module.__name__:
                found[attr[len("run_"):]] = fn
    return dict(sorted(found.items()))


def describe(name: str, job: Job) -> str:
    """First docstring line of the job, else of the query function it runs."""
    module = sys.modules[job.__module__]
    for candidate in (job, getattr(module, name, None)):
        doc = inspect.getdoc(candidate) if candidate is not None else None
        if doc:
            return doc.splitlines()[0]
    return ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m racelens",
                                     description="Run racelens jobs over a folder of raw tables.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", help="job name, as printed by 'list'")
    run.add_argument("data_dir",
                     help="folder holding <table>.parquet (or the delivered <table>.csv) per table")
    run.add_argument("--out", help="write the result as CSV files with a header into this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--master", help="Spark master, for example local[8]; default: from spark-submit")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        width = max(len(n) for n in registry)
        for name, job in registry.items():
            print(f"{name:<{width}}  {describe(name, job)}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m racelens list'")
    spark = build_session(app_name=f"racelens-{args.job}", master=args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        export.export_csv(result, args.out)
        print(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0
