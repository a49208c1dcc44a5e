"""Run one report or job and write its result as Parquet.

    python -m shopwindow rental.customer_balance /data/rental /out/balance as_of="2018-01-01 00:00:00"
    spark-submit --py-files shopwindow.zip shopwindow/__main__.py sales.top_customers_per_channel <root> <out> n=5

The first argument names a function in ``shopwindow.plans`` as ``module.function``; it is called
with the session, the tables root and the given parameters.  A parameter value is read as JSON
when it parses (numbers, lists, booleans), otherwise as text.  The output folder must not exist.
"""

from __future__ import annotations

import importlib
import inspect
import json
import sys

PLAN_MODULES = ("sales", "rental", "quality", "changes", "maintenance", "text")


def parse_params(pairs: list[str]) -> dict:
    params = {}
    for pair in pairs:
        name, sep, raw = pair.partition("=")
        if not sep or not name:
            raise SystemExit(f"parameter {pair!r} is not name=value")
        try:
            params[name] = json.loads(raw)
        except json.JSONDecodeError:
            params[name] = raw
    return params


def resolve(target: str):
    module_name, _, function_name = target.partition(".")
    if module_name not in PLAN_MODULES or not function_name or function_name.startswith("_"):
        raise SystemExit(f"unknown report {target!r}; use one of {', '.join(PLAN_MODULES)} as module.function")
    module = importlib.import_module(f"shopwindow.plans.{module_name}")
    fn = getattr(module, function_name, None)
    if not inspect.isfunction(fn) or fn.__module__ != module.__name__:
        raise SystemExit(f"{target!r} is not a report or job")
    return fn


def main(argv: list[str]) -> int:
    if len(argv) < 3:
        print(__doc__, file=sys.stderr)
        return 2
    target, root, output, *pairs = argv
    fn = resolve(target)
    params = parse_params(pairs)

    from shopwindow.session import build_session

    spark = build_session(app_name=f"shopwindow {target}")
    fn(spark, root, **params).write.mode("errorifexists").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
