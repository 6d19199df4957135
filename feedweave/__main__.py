"""Run one named query over a data folder and write its result as Parquet.

    python -m feedweave <query> <data_dir> <out_dir> [--master local[8]]
    python -m feedweave --list
"""

from __future__ import annotations

import argparse
import sys

from feedweave.plans import books, feeds, graph, news, recipes, streams
from feedweave.session import build_session

MODULES = [news, feeds, graph, books, recipes, streams]


def query_functions() -> dict:
    out = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedweave")
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    fns = query_functions()
    if args.list or not args.query:
        print("\n".join(sorted(fns)))
        return 0
    if args.query not in fns or not args.data_dir or not args.out_dir:
        parser.error("give a known query, a data folder and an output folder")
    spark = build_session(f"feedweave-{args.query}", master=args.master)
    fns[args.query](spark, args.data_dir).write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
