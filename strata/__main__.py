"""Command line: ``python -m strata <command> ...`` (run it under ``spark-submit`` on a cluster).

Commands:

* ``run --landing DIR --warehouse DIR --rules FILE`` - one incremental run over a
  landing folder of CSV objects: ingest, bronze, silver, audit; exits 2 when the
  gate blocks (the report is saved first).
* ``gold --warehouse DIR`` - rebuild both gold tables from the current silver.
* ``rebuild --export DIR --warehouse DIR`` - replace every layer from a tabular
  landing export (``landing_files``, ``landing_rows``, ``quality_rules``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from strata.plans import runs as P
from strata.plans.quality import AuditBlocked, rules_from_table
from strata.session import ensure_checkpoint_dir, use_utc
from strata.sinks.tables import Warehouse, read_layer
from strata.sources.landing import read_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run")
    run.add_argument("--landing", required=True)
    run.add_argument("--warehouse", required=True)
    run.add_argument("--rules", required=True, help="parquet file of quality rules")
    run.add_argument("--max-batches", type=int, default=None)
    gold = sub.add_parser("gold")
    gold.add_argument("--warehouse", required=True)
    rebuild = sub.add_parser("rebuild")
    rebuild.add_argument("--export", required=True)
    rebuild.add_argument("--warehouse", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"strata-{args.command}").getOrCreate()
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    wh = Warehouse(args.warehouse.rstrip("/"))
    now = dt.datetime.now(dt.timezone.utc)
    if args.command == "run":
        rules = rules_from_table(spark.read.parquet(args.rules))
        try:
            result = P.incremental_run(
                spark, wh, lambda: P.ingest_csv(spark, args.landing, wh, args.max_batches), rules, now
            )
        except AuditBlocked as blocked:
            print(blocked, file=sys.stderr)
            return 2
        print(f"raw {len(result.raw_batches)}, bronze {len(result.bronze_batches)}, silver {len(result.silver_batches)} batches")
    elif args.command == "gold":
        P.gold_refresh(spark, read_layer(spark, wh, "silver"), wh).show()
    else:
        files, rows = read_table(spark, args.export, "landing_files"), read_table(spark, args.export, "landing_rows")
        rules = rules_from_table(read_table(spark, args.export, "quality_rules"))
        P.full_rebuild(spark, files, rows, wh, rules, now)
    return 0


if __name__ == "__main__":
    sys.exit(main())
