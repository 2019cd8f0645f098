"""Run one job from the command line.

    python -m wagebasket --list
    python -m wagebasket wage_declines_ranked /data/wages --show 20
    python -m wagebasket primary_mart_build /data/wages --output /data/out/primary_rows
    python -m wagebasket research_summary /data/wages --set country=Slovakia --set min_growth=3

With ``spark-submit``, pass this file and the same arguments; the session then
takes its master and settings from the submit command.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from wagebasket import jobs


def available() -> dict:
    """Every job of ``wagebasket.jobs``: a public function of (spark, source_dir) and named parameters."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "source_dir"] and all(p.kind is p.KEYWORD_ONLY for p in params[2:]):
                out[name] = fn
    return out


def parameter(text: str) -> tuple[str, object]:
    """``name=value`` as a pair; the value is read as JSON where it is valid JSON, else as text."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and show or store its result."""
    parser = argparse.ArgumentParser(prog="wagebasket", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding the source tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--output", help="write the result as Parquet to this folder (replacing it)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--set", type=parameter, action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    args = parser.parse_args(argv)
    found = available()
    if args.list:
        for name, fn in sorted(found.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in found or not args.source_dir:
        parser.error("give a job name from --list and the source folder")
    unknown = {name for name, _ in args.set} - set(list(inspect.signature(found[args.job]).parameters)[2:])
    if unknown:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    from wagebasket.session import build_session
    spark = build_session()
    result = found[args.job](spark, args.source_dir, **dict(args.set))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
