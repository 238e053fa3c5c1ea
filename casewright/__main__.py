"""Run a named job from the command line: ``python -m casewright JOB DATA_DIR``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from casewright.queries import discover_jobs
from casewright.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    jobs = jobs or discover_jobs()
    parser = argparse.ArgumentParser(
        prog="casewright",
        description="Run one job over a folder of tables.",
        epilog="jobs:\n"
        + "\n".join(
            f"  {name:30} {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder that holds <table>.parquet"
    )
    parser.add_argument(
        "--output", help="where a job that writes documents, logs or stores puts them"
    )
    parser.add_argument(
        "--result",
        help="write the returned table to this new folder instead of showing its top",
    )
    args = parser.parse_args(argv)

    job = jobs[args.job]
    if args.output and "output" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} writes no files; use --result to keep its table")
    result = job(
        build_session(),
        args.data_dir,
        **({"output": args.output} if args.output else {}),
    )
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
