"""Run one job from the command line or through ``spark-submit``.

    python -m roadstar loading.load_warehouse /data/traffic
    python -m roadstar reports.busiest_roads_per_region_top10 /data/traffic --output /out/busiest
    spark-submit --master yarn --py-files roadstar.zip roadstar/__main__.py \
        streaming.jobs.stream_weather_observations /data/traffic

The package must be importable on the driver and executors (``--py-files`` with a
zip of ``roadstar/``, or ``PYTHONPATH``).  The job is named by its module below
``roadstar.plans`` (or ``roadstar``) and its function; it receives the session and
the input location.  The result is
shown, or written as Parquet with ``--output``.
"""

from __future__ import annotations

import argparse
import importlib

from roadstar.session import new_session


def resolve(name: str):
    module, _, function = name.rpartition(".")
    candidates = [f"roadstar.plans.{module}", f"roadstar.{module}"]
    for candidate in candidates:
        try:
            return getattr(importlib.import_module(candidate), function)
        except (ImportError, AttributeError):
            continue
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadstar", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function, e.g. loading.load_warehouse")
    parser.add_argument("location", help="folder holding the input tables or raw files")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    spark = new_session(f"roadstar {args.job}", master=args.master)
    result = resolve(args.job)(spark, args.location)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
