"""Run one job from the command line.

    spark-submit -m marketlake.cli daily_change /warehouse/market
    python -m marketlake.cli load_daily_quotes /warehouse/market --param load_time=2026-05-15T18:00:00
    python -m marketlake.cli top_gainers /warehouse/market --param limit=20 --show 20

Read-only queries print their first rows (``--show``) or write them as Parquet
(``--output``); writing jobs report where their run folder is.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from marketlake import session as sessions
from marketlake.plans import loads, pipeline, queries
from marketlake.streaming import quote_stream, trade_stream

MODULES = (queries, loads, pipeline, quote_stream, trade_stream)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def _value(text: str):
    """A number or date where the text is written as one; codes such as 0050 stay text."""
    if text.isdigit() and text != str(int(text)):
        return text
    for parse in (int, float):
        try:
            return parse(text)
        except ValueError:
            pass
    for parse in (dt.date.fromisoformat, dt.datetime.fromisoformat):
        try:
            return parse(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(description="Run a marketlake job over a warehouse root.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("root", help="folder holding <table>.parquet")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = sessions.session(f"marketlake-{args.job}")
    result = registry[args.job](spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
