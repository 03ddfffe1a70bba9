"""Run one lendkit report from the command line.

    python -m lendkit <job> <data_dir> [--master local[*]] [--show N] [--write PATH]

``<job>`` is a function name of ``lendkit.jobs`` (for example ``model_comparison``).
The result is shown (default 20 rows) or written as Parquet with ``--write``.
"""

from __future__ import annotations

import argparse
import inspect

from lendkit import jobs
from lendkit.session import build_session


def available_jobs() -> list[str]:
    """Jobs that need no more than a session and a folder."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters)[1:] in (["data_dir"], ["csv_path"])
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lendkit", description="Run one lendkit report.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--write", help="write the result as Parquet to this path")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
