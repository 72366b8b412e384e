"""Run one job from the command line.

    python -m capstan due_videos /data/captures --show 20
    python -m capstan listing_export /data/captures --out /data/feed

The job is looked up by name in ``capstan.plans`` and the streaming modules;
each takes ``(spark, data_dir)``.  ``--out`` writes the result as Parquet
(CSV for ``--format csv``) instead of showing it.
"""

from __future__ import annotations

import argparse
import sys

from capstan import session
from capstan.plans import archive, channels, listings, live, profiles
from capstan.streaming import first_seen, ingest, monitor

MODULES = [live, channels, profiles, listings, archive, ingest, monitor, first_seen]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m capstan", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("data_dir", help="folder holding the capture tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = session.build_session(args.master)
    df = find_job(args.job)(spark, args.data_dir)
    if args.out:
        writer = df.write.mode("overwrite")
        (writer.option("header", "true").csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
