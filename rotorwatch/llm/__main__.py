"""Run a corpus job on a directory of tables and print or write the result."""

import argparse
import inspect

from rotorwatch.llm import jobs
from rotorwatch.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and not name.startswith("_")
}


def main() -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(
        prog="python -m rotorwatch.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument("--output", help="new Parquet table for the whole result")
    parser.add_argument("--conf", action="append", default=[], metavar="K=V")
    args = parser.parse_args()
    spark = build_session(dict(setting.split("=", 1) for setting in args.conf))
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
