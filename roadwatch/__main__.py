"""Command line: run one job over a table folder and write its result.

    python -m roadwatch list
    python -m roadwatch run ranked_places --tables /data/tables --out /data/out/ranked_places [--format csv]

The result is written as a new committed run folder under ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from roadwatch.plans import accident_jobs, archive_jobs, geocode_jobs, incident_jobs, post_jobs, stored_jobs, text_jobs
from roadwatch.session import build_session
from roadwatch.sources.commit import new_run_path

MODULES = [accident_jobs, geocode_jobs, post_jobs, text_jobs, archive_jobs, incident_jobs, stored_jobs]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and sig.return_annotation == "DataFrame":
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadwatch")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding one <table>.parquet per input")
    run.add_argument("--out", required=True, help="output folder; each run adds a committed folder")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--model", help="folder of a saved incident model, for jobs that score posts")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.model and "model_dir" not in inspect.signature(available[args.job]).parameters:
        parser.error(f"{args.job} takes no model")
    spark = build_session(args.master)
    options = {"model_dir": args.model} if args.model else {}
    df = available[args.job](spark, args.tables, **options)
    target = new_run_path(args.out)
    writer = df.write.format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True).option("escape", '"')
    writer.save(target)
    print(target)


if __name__ == "__main__":
    main()
