"""Run one job from the command line.

    python -m riverbed list
    python -m riverbed <job> <input-folder> [--show N] [--out PATH]

The input folder holds the input tables as ``<table>.parquet``. Jobs write their datasets under the
session's ``spark.checkpoint.dir`` (pass ``--conf spark.checkpoint.dir=...`` through ``spark-submit`` on a
cluster). ``--out`` also writes the job's result as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import importlib
import sys

MODULES = ["riverbed.plans.warehouse", "riverbed.plans.landing", "riverbed.plans.lake", "riverbed.plans.customers",
           "riverbed.plans.sensors", "riverbed.plans.keyed", "riverbed.plans.listening",
           "riverbed.plans.log_audits", "riverbed.plans.estimates", "riverbed.plans.graphs",
           "riverbed.plans.models", "riverbed.plans.concurrency", "riverbed.plans.ingest", "riverbed.plans.backfill",
           "riverbed.plans.mart", "riverbed.plans.erasure", "riverbed.plans.training", "riverbed.plans.royalties",
           "riverbed.plans.key_audit", "riverbed.plans.subject_access", "riverbed.streaming.jobs",
           "riverbed.streaming.live_lake"]


def jobs() -> dict:
    """Every job of the package: functions named ``<job>_job`` taking (spark, folder)."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_"):
                found[attr[:-4]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="riverbed", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            fn = available[name]
            core = getattr(sys.modules[fn.__module__], name, None)
            doc = (fn.__doc__ or getattr(core, "__doc__", None) or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.folder:
        parser.error("unknown job or missing folder; try: python -m riverbed list")
    from riverbed.session import build_session
    spark = build_session(f"riverbed-{args.job}")
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
