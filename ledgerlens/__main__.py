"""Run one job from the command line.

    python -m ledgerlens JOB FOLDER [--show N] [--output PATH] [--format parquet|csv|json]

FOLDER holds one Parquet dataset per input table. Without ``--output`` the first N result rows
are shown; with it the whole result is written there.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerlens.plans import assembly, reports, streaming, training


def jobs() -> dict:
    """Every job of ``ledgerlens.plans`` by name."""
    found = {}
    for module in (assembly, reports, training, streaming):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ledgerlens-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
