"""Run one named job and write its result: ``python -m ledgerlens JOB --root R --out O``.

Options:
  --mode append|overwrite|errorifexists   write mode (default errorifexists)
  --format parquet|text|csv|json          output format (default parquet)
  --text                                  write the job's ``text`` column as text lines
  --merge-key COL[,COL]                   append only rows whose key is not in ``--out``
  --quarantine PATH                       for the loaders ``load_clean_tables`` and
                                          ``split_item_feed``: where rejected rows go
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ledgerlens import session
from ledgerlens.plans import records, reviews, text, topics, transactions
from ledgerlens.sources.tables import read_existing

MODULES = (transactions, reviews, text, topics, records)
# Jobs that write two tables themselves: kept rows to --out, rejected rows to
# --quarantine, merged by key so a rerun adds nothing.
LOADERS = {"load_clean_tables": transactions, "split_item_feed": records}


def find_job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and not name.startswith("_") and name.upper() != name:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def merge_new(spark: SparkSession, df, out: str, keys: list[str]):
    """Rows of ``df`` whose key is not yet in the table at ``out``."""
    current = read_existing(spark, out)
    return df if current is None else df.join(current.select(*keys), on=keys, how="left_anti")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="ledgerlens")
    p.add_argument("job")
    p.add_argument("--root", required=True, help="folder holding <table>.parquet")
    p.add_argument("--out", required=True)
    p.add_argument("--mode", default="errorifexists")
    p.add_argument("--format", default="parquet")
    p.add_argument("--text", action="store_true")
    p.add_argument("--merge-key", default=None)
    p.add_argument("--quarantine", default=None)
    a = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"ledgerlens-{a.job}").getOrCreate()
    session.configure(spark)
    if a.job in LOADERS:
        if not a.quarantine:
            raise SystemExit(f"{a.job} needs --quarantine")
        getattr(LOADERS[a.job], a.job)(spark, a.root, a.out, a.quarantine)
        return
    df = find_job(a.job)(spark, a.root)
    if a.text:
        df.select("text").write.mode(a.mode).text(a.out)
        return
    if a.merge_key:
        keys = a.merge_key.split(",")
        df.dropDuplicates(keys).transform(lambda d: merge_new(spark, d, a.out, keys)) \
            .write.mode("append").format(a.format).save(a.out)
        return
    df.write.mode(a.mode).format(a.format).save(a.out)


if __name__ == "__main__":
    main()
