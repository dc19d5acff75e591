"""Run one job by name: ``python -m tillsight JOB TABLES_DIR [--show N] [--output PATH]``.

The job is the function of that name (or ``<name>_job``) in the plan
modules; it reads the tables in TABLES_DIR. Under ``spark-submit`` leave out
``--master`` so the cluster's master is used.
"""

from __future__ import annotations

import argparse

from tillsight.plans import (
    anomalies, anomaly_scoring, customers, embeddings, frozen_models, history, lines, purchases, quality, repurchase, reports,
    segment_reports, segmentation, sequences, vectors,
)
from tillsight.session import build_session

PLAN_MODULES = [lines, customers, reports, vectors, segment_reports, quality, segmentation, sequences, anomalies,
                anomaly_scoring, embeddings, history, purchases, repurchase, frozen_models]


def find_job(name: str):
    for module in PLAN_MODULES:
        for candidate in (f"{name}_job", name):
            fn = getattr(module, candidate, None)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not candidate.startswith("_"):
                return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillsight", description=__doc__)
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; omit under spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", default=None, help="also write the result as Parquet to this new path")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master, shuffle_partitions=200 if args.master is None else 8)
    result = find_job(args.job)(spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
