"""Run one job over a snapshot folder: python -m deskpulse <job> <folder> [--out PATH].

Without --out the first rows are shown; with it the whole result is written
as Parquet (PATH must be new).  `--param name=value` (repeatable) passes a
report parameter, such as start, end, status, area or as_of, to the report
behind the job.  `python -m deskpulse --list` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from deskpulse import jobs
from deskpulse.plans import (
    categories,
    pages,
    quality,
    satisfaction,
    similar_tickets,
    status_history,
    trends,
)
from deskpulse.plans import tickets_by_area as tba
from deskpulse.session import build_session
from deskpulse.sources.tables import read_parquet_tables

# Modules holding the reports behind the jobs, searched by job name.
REPORT_MODULES = (tba, satisfaction, pages, categories, quality, trends, status_history,
                  similar_tickets)

# Report functions whose names differ from their job's.
REPORT_ALIASES = {"comment_preview": satisfaction.comment_previews}


def job_names() -> list[str]:
    skip = {"run_folder"}
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and name not in skip)


def report_for(job: str):
    """The report function behind a job that takes a table bundle, or None."""
    if job in REPORT_ALIASES:
        return REPORT_ALIASES[job]
    for module in REPORT_MODULES:
        fn = getattr(module, job, None)
        if callable(fn) and next(iter(inspect.signature(fn).parameters), "") == "tables":
            return fn
    return None


def parse_value(text: str) -> object:
    """A command-line value: true/false, an integer, a number, a comma list, or text."""
    if "," in text:
        return [parse_value(part) for part in text.split(",")]
    lowered = text.strip().lower()
    if lowered in ("true", "false"):
        return lowered == "true"
    try:
        return int(text)
    except ValueError:
        pass
    try:
        return float(text)
    except ValueError:
        return text


def parse_params(items: list[str]) -> dict[str, object]:
    params: dict[str, object] = {}
    for item in items:
        name, sep, value = item.partition("=")
        if not sep or not name.strip():
            raise ValueError(f"parameter {item!r} is not name=value")
        params[name.strip()] = parse_value(value)
    return params


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m deskpulse")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="snapshot folder with <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master, e.g. local[*]")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--param", action="append", default=[],
                        help="report parameter as name=value (repeatable)")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.folder:
        parser.error("give a job from --list and a snapshot folder")
    params = parse_params(args.param)
    spark = build_session(master=args.master)
    if params:
        report = report_for(args.job)
        if report is None:
            parser.error(f"{args.job} takes no parameters")
        accepted = set(inspect.signature(report).parameters) - {"tables"}
        unknown = set(params) - accepted
        if unknown:
            parser.error(f"unknown parameters {sorted(unknown)}; {args.job} takes "
                         f"{sorted(accepted)}")
        result = report(read_parquet_tables(spark, args.folder), **params)
    else:
        result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
