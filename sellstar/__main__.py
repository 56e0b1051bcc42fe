"""Run one job over a table folder, the weekly refresh, or the landing stream.

    python -m sellstar <module>.<job> <tables_dir> <output_path> [--master URL]
    python -m sellstar refresh <store> <landing_root> --load-date 2025-01-13
        [--prefix sellout/] [--registry-url 'https://host/{cnpj}'] [--master URL]
    python -m sellstar catch-up <store> <landing_root>
        --week sellout/2025/W01/=2025-01-06 [--week ...] [--registry-url URL] [--master URL]
    python -m sellstar land <store> <landing_root> --load-date 2025-01-13
        --checkpoint FOLDER [--continuous] [--prefix sellout/] [--master URL]

``<module>`` is one of the ``sellstar.jobs`` modules (cleanse, facts,
dimensions, reports, warehouse) and ``<job>`` one of its functions.
The output path must not exist yet. ``refresh`` resumes a run that was stopped;
``catch-up`` refreshes once per week's folder, oldest first, and prints what each run changed;
``land`` takes all files that have arrived, or goes on watching if continuous.
"""

from __future__ import annotations

import argparse
import datetime as dt
import functools
import importlib
import sys

from sellstar.operators.registry_fetch import fetch_registry_batched, http_fetch
from sellstar.plans.catch_up import catch_up
from sellstar.plans.refresh import RefreshParams, refresh_warehouse
from sellstar.session import build_session
from sellstar.sources.store import TableStore
from sellstar.streaming.jobs import stream_landing_files

JOB_MODULES = ("cleanse", "facts", "dimensions", "reports", "warehouse")


def resolve(name: str):
    module, _, job = name.partition(".")
    if module not in JOB_MODULES or not job or job.startswith("_"):
        raise SystemExit(f"unknown job {name!r}; expected <module>.<job> with module in {JOB_MODULES}")
    fn = getattr(importlib.import_module(f"sellstar.jobs.{module}"), job, None)
    if not callable(fn):
        raise SystemExit(f"unknown job {name!r}")
    return fn


def run_flow(flow: str, argv: list[str]) -> int:
    """The refresh, a catch-up on several weeks, or the landing stream on a table store."""
    p = argparse.ArgumentParser(prog=f"python -m sellstar {flow}")
    p.add_argument("store")
    p.add_argument("landing_root")
    if flow == "catch-up":
        p.add_argument("--week", action="append", required=True, metavar="PREFIX=LOAD_DATE")
    else:
        p.add_argument("--load-date", required=True)
        p.add_argument("--prefix", default="sellout/")
    p.add_argument("--master", default=None)
    if flow != "land":
        p.add_argument("--registry-url", default=None)
    else:
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--continuous", action="store_true")
    args = p.parse_args(argv)
    spark = build_session(app_name=f"sellstar {flow}", master=args.master)
    store = TableStore(spark, args.store)
    url = None if flow == "land" else args.registry_url
    lookup = functools.partial(fetch_registry_batched, fetch=http_fetch(url)) if url else None
    if flow == "catch-up":
        weeks = [tuple(week.rsplit("=", 1)) for week in args.week]
        catch_up(spark, store, args.landing_root, weeks, lookup).show(len(weeks), truncate=False)
    elif flow == "refresh":
        params = RefreshParams(args.load_date, dt.datetime.fromisoformat(args.load_date), args.prefix)
        refresh_warehouse(spark, store, args.landing_root, params, lookup=lookup)
    else:
        stream_landing_files(
            spark, args.landing_root, args.prefix, args.load_date, store, args.checkpoint,
            available_now=not args.continuous,
        ).awaitTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in ("refresh", "catch-up", "land"):
        return run_flow(argv[0], argv[1:])
    p = argparse.ArgumentParser(prog="python -m sellstar", description=__doc__.splitlines()[0])
    p.add_argument("job")
    p.add_argument("tables_dir")
    p.add_argument("output_path")
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    fn = resolve(args.job)
    spark = build_session(app_name=f"sellstar {args.job}", master=args.master)
    fn(spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
