"""Run one warehouse query from the command line.

    python -m shopstream QUERY ROOT [--out PATH] [--show N] [--param name=value ...]

ROOT is the folder holding the raw tables. With --out the result is written as
Parquet; otherwise the first N rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from shopstream.plans import queries, streaming_queries
from shopstream.session import local_session


def _functions() -> dict:
    out = {}
    for mod in (queries, streaming_queries):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "root"]:
                    out[name] = fn
    return out


def main(argv=None) -> None:
    fns = _functions()
    ap = argparse.ArgumentParser(prog="shopstream", description="Run a warehouse query.")
    ap.add_argument("query", choices=sorted(fns))
    ap.add_argument("root", help="folder holding the raw tables")
    ap.add_argument("--out", help="write the result as Parquet here")
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("--param", action="append", default=[], help="extra parameter name=value")
    args = ap.parse_args(argv)
    spark = local_session()
    params = dict(p.split("=", 1) for p in args.param)
    df = fns[args.query](spark, args.root, **params)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
