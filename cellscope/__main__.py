"""Run one job from the command line.

    python -m cellscope JOB LANDING_FOLDER [--warehouse PATH] [--day DATE] [--country CODE]
                        [--output PATH] [--show N] [--master URL]

JOB is any function of :mod:`cellscope.runs` (for example
``users_per_lau_day_night`` or ``load_all``). The result is written as
Parquet to ``--output`` when given, otherwise its first rows are printed.
``load_all`` and ``refresh_warehouse_day`` take the warehouse, day and country.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cellscope import runs
from cellscope.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(runs, inspect.isfunction)
                  if fn.__module__ == runs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cellscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names(), metavar="JOB", help="job to run")
    parser.add_argument("landing", help="landing folder with the raw feeds")
    parser.add_argument("--output", help="write the result as Parquet here (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL (default: from spark-submit or the environment)")
    options = ("warehouse", "day", "country")
    for name in options:
        parser.add_argument(f"--{name}", help=f"{name} of the load jobs")
    args = parser.parse_args(argv)
    given = {name: getattr(args, name) for name in options if getattr(args, name)}
    unknown = given.keys() - inspect.signature(getattr(runs, args.job)).parameters.keys()
    if unknown:
        parser.error(f"{args.job} does not take --{', --'.join(sorted(unknown))}")

    spark = build_session(args.master, app_name=f"cellscope-{args.job}")
    result = getattr(runs, args.job)(spark, args.landing, **given)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
