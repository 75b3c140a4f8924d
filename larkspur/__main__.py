"""Run one job from the command line and write its result as Parquet.

    python -m larkspur contact_360 /data/crm /data/out/contact_360
    python -m larkspur orders_for_customer /data/crm /data/out/c7 --set customer_id=7
    spark-submit --master yarn larkspur/__main__.py load_crm /data/crm /data/out/summary --set target=/data/loads/july

The job is ``run_<name>`` of one of the job modules; it reads the tables
from the given folder. The result goes to a new folder (an existing one is
an error, never overwritten). ``--set`` gives the job's own parameters; a job that
writes tables or keeps a stream's progress goes on where it stood when it is started again
with the same ``target``. Under spark-submit the master and cluster
settings come from spark-submit; a plain ``python -m`` run is local.
"""

from __future__ import annotations

import argparse
import ast
import importlib
import inspect

JOB_MODULES = ("larkspur.plans.reports", "larkspur.plans.analytics", "larkspur.plans.checks",
               "larkspur.plans.load", "larkspur.plans.identity", "larkspur.plans.sketches",
               "larkspur.plans.propensity", "larkspur.plans.clean_load", "larkspur.plans.timelines", "larkspur.plans.merge",
               "larkspur.streaming.interactions", "larkspur.streaming.merges", "larkspur.streaming.orders")


def find_job(name: str):
    """The ``run_<name>`` function of the job modules, or None."""
    for module_name in JOB_MODULES:
        job = getattr(importlib.import_module(module_name), f"run_{name}", None)
        if job is not None and job.__module__ == module_name:
            return job
    return None


def job_names() -> list[str]:
    names = []
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        names += [n[4:] for n in dir(module)
                  if n.startswith("run_") and getattr(module, n).__module__ == module_name]
    return sorted(names)


def parameter(text: str) -> tuple[str, object]:
    """Name and value of a NAME=VALUE argument."""
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="larkspur", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. contact_360; 'list' prints them all")
    parser.add_argument("tables", nargs="?", help="folder holding the CRM tables")
    parser.add_argument("out", nargs="?", help="new folder for the result")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the job; numbers and lists as in Python, everything else is text")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return
    job = find_job(args.job)
    if job is None or not args.tables or not args.out:
        parser.error(f"unknown job {args.job!r} or missing folders; try 'list'")
    settings = dict(parameter(text) for text in args.set)
    unknown = set(settings) - set(inspect.signature(job).parameters)
    if unknown:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    from pyspark.sql import SparkSession
    from larkspur.session import RECOMMENDED_CONF
    builder = SparkSession.builder.appName(f"larkspur-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    job(spark, args.tables, **settings).write.parquet(args.out)


if __name__ == "__main__":
    main()
