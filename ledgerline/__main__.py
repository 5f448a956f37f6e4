"""Run one report or job from the command line.

    python -m ledgerline invoicing.top_clients_by_sales /data/store --show 20
    python -m ledgerline changes.apply_payment_inserts /data/store --out /data/next/invoices

REPORT names a function in ``ledgerline.plans`` as ``module.function``; it is
called with the session and DATA_DIR, the folder holding one
``<table>.parquet`` per table.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from ledgerline.session import build_session


def resolve(report: str):
    """The plan function named ``module.function`` in ``ledgerline.plans``."""
    module_name, _, function_name = report.partition(".")
    if not module_name or not function_name:
        raise SystemExit(f"report must look like module.function, got {report!r}")
    try:
        module = importlib.import_module(f"ledgerline.plans.{module_name}")
    except ModuleNotFoundError as err:
        raise SystemExit(f"no report module {module_name!r}") from err
    fn = getattr(module, function_name, None)
    params = list(inspect.signature(fn).parameters) if callable(fn) else []
    if params[:2] != ["spark", "data_dir"]:
        raise SystemExit(f"{report!r} is not a report taking (spark, data_dir)")
    return fn


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__.split("\n\n")[0])
    parser.add_argument("report", help="module.function in ledgerline.plans")
    parser.add_argument("data_dir", help="folder with one <table>.parquet per table")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead")
    parser.add_argument("--master", help="Spark master, such as local[8]; default from the environment")
    args = parser.parse_args(argv)

    fn = resolve(args.report)
    spark = build_session(master=args.master)
    result = fn(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
