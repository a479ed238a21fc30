"""Command line: run one dated load of all five feeds.

    python -m dealerflow --data /data/current --out /lake/dealer --run-id 20250102 [--run-time-ms N] [--user NAME]

Prints one line per output with the rows it holds after the run.  Rerunning the same run id
resumes an interrupted run and leaves finished outputs as they are.
"""

from __future__ import annotations

import argparse

from dealerflow.plans.common import RUN_TIME_MS, RUN_USER
from dealerflow.plans.load import run_daily_load
from dealerflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dealerflow", description="Run one dated load of the dealer feeds.")
    parser.add_argument("--data", required=True, help="folder holding the feed, master and stored target tables")
    parser.add_argument("--out", required=True, help="output root for status tables, targets and the manifest")
    parser.add_argument("--run-id", required=True)
    parser.add_argument("--run-time-ms", type=int, default=RUN_TIME_MS, help="run time as epoch milliseconds")
    parser.add_argument("--user", default=RUN_USER)
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    for row in run_daily_load(spark, args.data, args.out, args.run_id, args.run_time_ms, args.user).collect():
        print(f"{row.output}\t{row.rows}")


if __name__ == "__main__":
    main()
