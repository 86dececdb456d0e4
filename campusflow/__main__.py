"""Run one job from the command line and write its result.

    python -m campusflow attendance.weekly_ada /data/landed /data/reports/weekly_ada
    python -m campusflow alumni.cumulative_reach /data/landed /data/reports/reach --param as_of=2019-03-01

The job is ``<module>.<function>`` in ``campusflow.jobs``; ``--param
name=value`` passes keyword arguments (numbers are parsed, other values stay
text); ``--format`` picks the output format (parquet by default).  Without
``--master`` the session uses the cluster the launcher provides.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from campusflow.session import build_session


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="campusflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function under campusflow.jobs, e.g. attendance.weekly_ada")
    parser.add_argument("root", help="folder of landed tables (<table>.parquet)")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--param", action="append", default=[], help="name=value keyword argument")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None, help="e.g. local[8]; default: the launcher's cluster")
    args = parser.parse_args(argv)
    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"campusflow.jobs.{module_name}"), func_name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    result = job(spark, args.root, **{k: _value(v) for k, v in params.items()})
    result.write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
