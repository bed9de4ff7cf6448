"""Command line: run one job over a folder of tables.

    python -m pulsegrid <job> <tables-folder> [--out PATH] [--show N]

Jobs that write intermediate tables use spark.checkpoint.dir, which must
name a folder every executor can reach.
"""

from __future__ import annotations

import argparse

from pulsegrid.plans.registry import jobs
from pulsegrid.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pulsegrid")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("tables", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = build_session(f"pulsegrid-{args.job}")
    result = jobs()[args.job](spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
