"""Run one job by name: ``python -m priorline JOB ROOT [--out PATH] [--show N]``.

ROOT is the folder holding the input tables (``<ROOT>/<table>.parquet``).
With ``--out`` the result is written as Parquet; otherwise ``--show`` rows are
printed.
"""

from __future__ import annotations

import argparse

from priorline.queries import QUERIES
from priorline.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="priorline")
    parser.add_argument("job", choices=sorted(QUERIES))
    parser.add_argument("root")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = QUERIES[args.job](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
