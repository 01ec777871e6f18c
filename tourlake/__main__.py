"""Command line: ``python -m tourlake <job> <raw_root> [--warehouse DIR] [--out DIR]``.

``build_all_models`` and ``nightly_refresh`` store their tables in the
warehouse; any other job's result is written to ``--out`` as Parquet. Without
an output folder only a preview of its first rows is shown. Under ``spark-submit`` the session
comes from the submit configuration.
"""

from __future__ import annotations

import argparse
import inspect

from tourlake import jobs
from tourlake.session import get_session

PREVIEW_ROWS = 50


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "replay_loads"
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tourlake", description="Run a tourlake job over a folder of raw exports.")
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("raw_root", help="folder holding <table>.parquet for each raw export")
    parser.add_argument("--warehouse", help="folder for stored tables (default: under spark.checkpoint.dir)")
    parser.add_argument("--out", help=f"write the whole result here as Parquet (default: show its first {PREVIEW_ROWS} rows)")
    parser.add_argument("--master", help="Spark master when not run under spark-submit")
    args = parser.parse_args(argv)

    spark = get_session(args.master)
    fn = getattr(jobs, args.job)
    kwargs = {"warehouse": args.warehouse} if "warehouse" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.raw_root, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(PREVIEW_ROWS, truncate=False)
        print(f"Preview of at most {PREVIEW_ROWS} rows; --out writes the whole result.")


if __name__ == "__main__":
    main()
