"""Run one job from the command line.

    python -m reviewrec recommend_users /data/tables /data/out/recommendations

The session takes its master and settings from the environment
(``spark-defaults.conf``, ``PYSPARK_SUBMIT_ARGS``).  The job reads the tables
folder and its result is written as Parquet to the output path (failing if
it exists, unless --mode says otherwise).  ``--set NAME=VALUE`` gives a
parameter of the job; the value is read as Python or else taken as text.
"""

from __future__ import annotations

import argparse
import ast

from pyspark.sql import SparkSession

from .plans import features, model, pipelines, ratings, reviews, selection, serving, streams, upkeep

MODULES = (reviews, ratings, features, model, selection, serving, streams, upkeep, pipelines)


def jobs() -> dict:
    """Every public job function of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                returns = getattr(fn, "__annotations__", {}).get("return")
                defaults = len(fn.__defaults__ or ())
                takes_folder = code is not None and code.co_varnames[:2] == ("spark", "tables_dir")
                if takes_folder and code.co_argcount - defaults == 2 and returns == "DataFrame":
                    found[name] = fn
    return found


def parameter(text: str) -> tuple[str, object]:
    """'name=value' as a pair."""
    name, equals, value = text.partition("=")
    if not name or not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="reviewrec", description="Run a reviewrec job over a tables folder.")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--mode", default="errorifexists", help="Spark save mode for the output")
    parser.add_argument("--set", dest="parameters", metavar="NAME=VALUE", type=parameter, action="append", default=[], help="a parameter of the job")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"reviewrec-{args.job}").getOrCreate()
    jobs()[args.job](spark, args.tables_dir, **dict(args.parameters)).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
