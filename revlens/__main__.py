"""Command line: run one named job over a folder of raw tables and save it.

    python -m revlens top_businesses_by_sentiment --input DIR --output OUT --k 10 --format csv
    spark-submit -m revlens ... (or spark-submit revlens/__main__.py ...)

Results are saved as Parquet tables; ``--format csv`` saves a small report as
one CSV file with a header instead. The run fails if the output exists. The
input folder holds Parquet tables or the delimited exports. ``quarantine_bad_reviews`` saves both
the clean table (``OUT/clean``) and the quarantine (``OUT/quarantine``).
"""

from __future__ import annotations

import argparse
import inspect

from revlens.operators import quality
from revlens.plans import jobs
from revlens.plans.tables import Tables
from revlens.session import build_session
from revlens.sources.sinks import write_result, write_table
from revlens.streaming import jobs as streaming_jobs


def _job(name: str):
    for module in (jobs, streaming_jobs):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="revlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, e.g. top_businesses_by_sentiment")
    parser.add_argument("--input", required=True, help="folder of raw tables")
    parser.add_argument("--output", required=True, help="output path; must not exist")
    parser.add_argument("--k", type=int, help="size of top-k results")
    parser.add_argument("--format", choices=("csv", "parquet"), default="parquet")
    parser.add_argument("--master", help="Spark master; default: from spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(f"revlens-{args.job}", args.master)
    if args.job == "quarantine_bad_reviews":
        clean, quarantined = quality.quarantine_split(Tables(spark, args.input).raw("reviews"))
        write_table(clean, f"{args.output}/clean")
        write_table(quarantined, f"{args.output}/quarantine")
        return
    fn = _job(args.job)
    kwargs = {}
    if args.k is not None:
        if "k" not in inspect.signature(fn).parameters:
            raise SystemExit(f"{args.job} takes no k")
        kwargs["k"] = args.k
    result = fn(spark, args.input, **kwargs)
    if args.format == "parquet":
        write_table(result, args.output)
    else:
        write_result(result, args.output)


if __name__ == "__main__":
    main()
