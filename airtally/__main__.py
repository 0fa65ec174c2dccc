"""Run one job from the command line.

    python -m airtally JOB DATA_DIR [--out FOLDER] [--show N] [--param NAME=VALUE ...]

JOB is any job of ``airtally.plans.batch``, ``streams`` or ``upkeep``. The result is
written as Parquet to ``--out`` (a folder that must not exist yet) or its first
rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from airtally.plans import batch, streams, upkeep


def jobs() -> dict:
    """Every runnable job by name."""
    found = {}
    for module in (batch, streams, upkeep):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return {"true": True, "false": False}.get(text.lower(), text)


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write or print its result."""
    registry = jobs()
    parser = argparse.ArgumentParser(prog="python -m airtally", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--param", action="append", default=[], help="job parameter NAME=VALUE")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"airtally {args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
