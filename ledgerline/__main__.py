"""Run one job over a data folder from the command line.

    python -m ledgerline sales_per_month /data/sales --output /data/out/monthly
    python -m ledgerline live_sales_job /data/sales --show 20

The data folder holds ``txn_messages.parquet`` and the stored tables. The
result is written as Parquet to ``--output``, or shown with ``--show``.
"""

from __future__ import annotations

import argparse
import sys

from ledgerline.plans import batch, live, upkeep
from ledgerline.session import build_session

JOBS = {
    name: getattr(module, name)
    for module in (batch, live, upkeep)
    for name in dir(module)
    if not name.startswith("_") and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and name not in {"output_summary", "open_output_tables", "new_commit", "backfill", "start_live_job", "Replay"}
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline", description="Run a sales job over a data folder.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
