"""Run one job from the command line.

    python -m cartwheel JOB FOLDER [--out PATH] [--show N] [--master URL]

JOB is any job name in ``cartwheel.plans`` (for example ``top_categories`` or
``score_clickstream``); FOLDER holds the shop tables as ``<table>.parquet``.
The result is written as Parquet to ``--out`` or printed with ``--show``.
Under spark-submit the session's own master and settings are used.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cartwheel.plans import clicks, customers, itemsets, messages, models, shop, steps, streams
from cartwheel.session import RECOMMENDED_CONF
from cartwheel.sources.tables import write_table

PLAN_MODULES = (shop, clicks, customers, itemsets, models, messages, streams, steps)


def jobs() -> dict:
    """Job name -> function taking (spark, folder)."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            public = fn.__module__ == module.__name__ and not name.startswith("_")
            if public and params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cartwheel", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("folder")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master when not run under spark-submit")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"cartwheel-{args.job}").config(map=RECOMMENDED_CONF)
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = jobs()[args.job](spark, args.folder)
    if result is None:
        raise SystemExit("an input table is missing; see the warnings above")
    if args.out:
        write_table(result, args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
