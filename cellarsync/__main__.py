"""Run one named job from the command line.

    python -m cellarsync JOB ROOT [--show N] [--out PATH] [--master local[8]]

``ROOT`` is the folder holding the raw extracts as Parquet.  The result is
printed (``--show``) or written as Parquet (``--out``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cellarsync.plans import queries
from cellarsync.session import RECOMMENDED_CONF, ensure_checkpoint_dir


def main() -> None:
    jobs = sorted(n for n in dir(queries) if not n.startswith("_") and callable(getattr(queries, n))
                  and getattr(queries, n).__module__ == queries.__name__)
    parser = argparse.ArgumentParser(prog="cellarsync")
    parser.add_argument("job", choices=jobs)
    parser.add_argument("root")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master")
    args = parser.parse_args()
    builder = SparkSession.builder.appName(f"cellarsync-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    df = getattr(queries, args.job)(spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
