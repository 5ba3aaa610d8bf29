"""Command line: run one job over a folder of stored tables.

    python -m bidlens list
    python -m bidlens region_funnel_db_export /data/adlog --show 20
    python -m bidlens user_profiles_text_export /data/adlog --output /data/out/profiles

Jobs that write their own files put them under the session's shared folder
(``bidlens.output.dir`` or ``spark.checkpoint.dir``); ``--output`` also stores
the returned rows as Parquet at the given path (which must not exist).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from bidlens.plans import apps, catalog, geo, ingest, profiles, reports

JOB_MODULES = [reports, apps, profiles, geo, ingest, catalog]


def jobs() -> dict:
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and all(p.default is None for p in params[2:]):
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bidlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    parser.add_argument("--output", help="store the returned rows as Parquet here")
    args = parser.parse_args(argv)

    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; run 'python -m bidlens list'")

    from bidlens.session import builder

    spark = builder(f"bidlens-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
