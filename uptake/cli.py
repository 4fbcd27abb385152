"""Run a job or report from the command line.

    spark-submit uptake/__main__.py weekly_hits /data/adoption --out /data/reports/weekly_hits
    python -m uptake ingest_batch_job /data/adoption --out /data/reports/ingested

The job reads the tables of the given folder; its result is written as
Parquet to ``--out`` (or shown when ``--out`` is left off).  Jobs that write
their own outputs (message log, store, quarantine) put them under
``spark.checkpoint.dir`` unless the library function is called with paths.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from uptake.plans import collection, health, ingest, log, recovery, rollups, sensors, store, weekly


def jobs() -> dict:
    """Job name to plan function ``fn(spark, tables_dir)``."""
    out = {}
    for module in (weekly, sensors, collection, health, log, ingest, store, recovery, rollups):
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_")
                    and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "tables_dir")
                    and fn.__code__.co_argcount - len(fn.__defaults__ or ()) == 2
                    and fn.__annotations__.get("return") in ("DataFrame", DataFrame)):
                out[name] = fn
    return out


def main(argv=None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="uptake", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"uptake-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
