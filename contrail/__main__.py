"""Command line: run one job over a folder of tables and show or store its result.

    python -m contrail country_complaints /data/tables --show 20
    python -m contrail classify_judgments /data/tables --out /data/labels --format parquet
"""

from __future__ import annotations

import argparse
import sys

from contrail import jobs
from contrail.session import build_session
from contrail.streaming import ingest as stream_ingest
from contrail.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    """Every job taking (spark, tables_dir), by name."""
    out = {name: getattr(jobs, name) for name in dir(jobs)
           if not name.startswith("_") and callable(getattr(jobs, name)) and getattr(jobs, name).__module__ == jobs.__name__}
    for module in (stream_jobs, stream_ingest):
        for name in dir(module):
            if name.startswith(("stream_", "resume_")):
                out[name] = getattr(module, name)
    return out


def main(argv: list[str] | None = None) -> int:
    found = available_jobs()
    parser = argparse.ArgumentParser(prog="contrail", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(found))
    parser.add_argument("tables_dir", help="folder holding judgments.parquet, csv_uploads.parquet, ...")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", default=None, help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format for --out")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = found[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
