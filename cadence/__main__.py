"""Command line: run the analyses over a warehouse folder.

    python -m cadence --warehouse DIR --out DIR [--task churn|rules|rfm|all]
                      [--checkpoint-dir DIR]

The warehouse folder holds one Parquet table per name (``fact_internet_sales``,
``dim_customer``, ...). Each task writes its result tables under ``--out``.
Spark settings (master, memory, checkpoint folder) come from the usual
``spark-submit`` options or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse

from cadence.plans import churn, rfm, rules
from cadence.session import build_session, checkpoint_dir


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cadence", description=__doc__.splitlines()[0])
    parser.add_argument("--warehouse", required=True, help="folder or URI of the tables")
    parser.add_argument("--out", required=True, help="folder or URI for the results")
    parser.add_argument("--task", choices=["churn", "rules", "rfm", "all"], default="all")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for checkpoints, used when the session "
                             "does not already name one in spark.checkpoint.dir")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    sc = spark.sparkContext
    if args.checkpoint_dir and not (sc.getCheckpointDir()
                                    or spark.conf.get("spark.checkpoint.dir", None)):
        sc.setCheckpointDir(args.checkpoint_dir)
    checkpoint_dir(spark)
    out = args.out.rstrip("/")
    if args.task in ("churn", "all"):
        run = churn.run_churn(spark, args.warehouse, f"{out}/churn")
        run.summary.show(truncate=False)
    if args.task in ("rules", "all"):
        found = rules.seasonal_rules_job(spark, args.warehouse, f"{out}/seasonal_rules")
        print(f"seasonal rules: {found.count()}")
    if args.task in ("rfm", "all"):
        segments = rfm.rfm_segmentation_job(spark, args.warehouse, f"{out}/rfm_segments")
        segments.groupBy("segment", "segment_name").count().orderBy("segment").show()
    spark.stop()


if __name__ == "__main__":
    main()
