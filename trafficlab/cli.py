"""Command-line runner: run one job from its inputs to a written table.

    python -m trafficlab site_pv --input /data/tables --output /data/reports/site_pv
    python -m trafficlab traffic_report_from_logs --logs /data/landed --output /data/reports/daily
    python -m trafficlab --list
    python -m trafficlab site_pv --help

On a cluster, submit the script ``run_job.py`` with ``spark-submit``; the
master then comes from the launcher.  The result is written as Parquet (or CSV /
JSON with ``--format``) to ``--output``, which must not exist unless
``--replace`` is given; a job that writes a folder of its own replaces that
one too.  A job's further arguments are options of the same name, as ``--help``
after its name shows.  Jobs that keep state (streams, merged tables) take
``--state`` for their working folder; without it they use a fresh folder under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from trafficlab.plans import clicks, journeys, landing, layout, logfiles, merges, scores, sketches, streams, text
from trafficlab.plans import traffic, visitors

MODULES = [traffic, clicks, journeys, landing, scores, text, visitors, layout, sketches, logfiles, merges, streams]


def jobs() -> dict:
    """Every public job of the plan modules: functions of a session that return a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            if next(iter(signature.parameters), None) == "spark" and signature.return_annotation == "DataFrame":
                found[name] = fn
    return found


# The names that shared options have in the jobs.
SHARED = {"data_dir": "input", "root": "state", "replace": "replace"}
TYPES = {"int": int, "float": float}


def _own_options(parser: argparse.ArgumentParser, job) -> list[str]:
    """Add an option for every argument that only this job has; returns their names."""
    own = [p for name, p in inspect.signature(job).parameters.items() if name != "spark" and name not in SHARED]
    for p in own:
        parser.add_argument("--" + p.name.replace("_", "-"), required=p.default is p.empty,
                            default=p.default, type=TYPES.get(str(p.annotation).split(" ")[0], str))
    return [p.name for p in own]


def main(argv: list[str] | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="trafficlab", description=__doc__.splitlines()[0], allow_abbrev=False)
    parser.add_argument("job", nargs="?", choices=sorted(registry), metavar="job")
    parser.add_argument("--input", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--replace", action="store_true", help="replace existing output folders")
    parser.add_argument("--state", help="working folder of stateful jobs (streams, merges)")
    parser.add_argument("--master", default=None, help="Spark master; the launcher's when omitted")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    argv = sys.argv[1:] if argv is None else argv
    job = registry.get(argv[0]) if argv else None
    own = _own_options(parser, job) if job else []
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if job is None:
        parser.error("give the job's name first")
    parameters = inspect.signature(job).parameters
    if not args.output or not (args.input or "data_dir" not in parameters or getattr(args, "logs", None)):
        parser.error("give --output, and --input or another source that the job takes")

    from trafficlab.session import build_session
    spark = build_session(master=args.master)
    given = {name: getattr(args, name) for name in own}
    given |= {name: getattr(args, option) for name, option in SHARED.items() if name in parameters}
    result = job(spark, **given)
    writer = result.write.mode("overwrite" if args.replace else "errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
