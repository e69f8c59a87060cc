"""Run one job by name and save its result.

    spark-submit livecast/__main__.py <job> <root> <out> [--format parquet|csv]
    python -m livecast <job> <root> <out>

``root`` holds the stored tables; ``out`` receives the job's result. With
no ``out``, the first rows are printed instead.
"""

from __future__ import annotations

import argparse

from livecast.plans import activity, export, fetches, listings, profiles, refresh, reports, snapshots, streams, videos
from livecast.session import build_session
from livecast.sources.csv_files import write_csv

MODULES = (streams, snapshots, videos, profiles, fetches, export, refresh, listings, reports, activity)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="livecast", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)
    spark = build_session(f"livecast-{args.job}")
    result = find_job(args.job)(spark, args.root)
    if args.out is None:
        result.show(20, truncate=False)
    elif args.format == "csv":
        write_csv(result, args.out, mode="errorifexists")
    else:
        result.write.parquet(args.out)


if __name__ == "__main__":
    main()
