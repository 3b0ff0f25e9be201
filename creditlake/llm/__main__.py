"""Run one corpus job over its whole table and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from creditlake.llm import jobs
from creditlake.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m creditlake.llm",
        description=__doc__,
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder with documents, labels and embeddings",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
