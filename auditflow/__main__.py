"""Run one query by name and write its result.

    python -m auditflow <query> <data_dir> <out_path> [--format parquet|json|csv] [--master local[*]]
    python -m auditflow --list

``data_dir`` holds ``audit_raw.parquet``, ``allowlist_log.parquet`` and ``ecs_topic.parquet``. On a
cluster, pass this file to ``spark-submit`` with the same arguments (leave ``--master`` out so the
submitted master is used), or call the query functions directly; ``spark.checkpoint.dir`` must name a
shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from auditflow.plans import access, activity, batch, followup, history
from auditflow.session import build_session
from auditflow.streaming import queries as streaming

_HELPERS = {"build_ecs_table", "build_approved_table", "build_allowlist_state", "purge_raw_store", "retained", "summarize_unapproved",
            "unapproved_execs", "scope_of", "own_rows", "changes"}


def _queries() -> dict:
    found = {}
    for module in (batch, activity, followup, access, history, streaming):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in _HELPERS:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m auditflow", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_path", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None, help="e.g. local[*]; default: from spark-submit")
    parser.add_argument("--partitions", default="200", help="spark.sql.shuffle.partitions (AQE coalesces)")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    queries = _queries()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or not args.data_dir or not args.out_path:
        parser.error("give a known query, a data folder and an output path (see --list)")
    spark = build_session(args.master, shuffle_partitions=int(args.partitions))
    result = queries[args.query](spark, args.data_dir)
    result.write.mode("overwrite").format(args.format).save(args.out_path)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
