"""Command line: ``python -m starmart <job> <input_dir> [--master M] [--warehouse DIR] [--show N]``.

Runs one job over a folder of input tables (``<name>.parquet``) and prints the first rows
of its result. Jobs that write tables put them under the warehouse folder.
"""

from __future__ import annotations

import argparse

from starmart.plans import jobs
from starmart.session import get_session

JOBS = sorted(
    name for name, fn in vars(jobs).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
    and name not in {"mart_root", "mart"}
)


def main() -> None:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("input_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--warehouse", default=None, help="folder for tables the job writes")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args()
    extra = {"starmart.warehouse.dir": args.warehouse} if args.warehouse else {}
    spark = get_session(args.master, app=f"starmart-{args.job}", extra=extra)
    getattr(jobs, args.job)(spark, args.input_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
