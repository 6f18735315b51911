"""Run one job from the command line.

    python -m killfeed <job> <tables_dir> [--show N] [--save PATH]

``<tables_dir>`` is the folder holding players.parquet, deaths.parquet and the
other tables. The job performs its own writes (result tables, exports) under
``spark.killfeed.store``; ``--save`` also writes the returned rows as Parquet
to a new folder. ``python -m killfeed --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from killfeed.plans import job_catalog
from killfeed.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m killfeed", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the stored tables")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--save", help="also write the result rows as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default: from spark-submit")
    args = parser.parse_args(argv)
    catalog = job_catalog()
    if args.list:
        print("\n".join(sorted(catalog)))
        return 0
    if args.job not in catalog or not args.tables_dir:
        parser.error(f"give a job name from --list and a tables folder (got {args.job!r})")
    spark = build_session(args.master)
    result = catalog[args.job](spark, args.tables_dir)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
