"""Run one corpus job on a folder of tables, and write its result as JOB.parquet."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from starloom.llm.jobs import JOBS
from starloom.runtime.session import build_session
from starloom.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="python -m starloom.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--tables", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output", dest="output_dir", required=True, help="a folder for results"
    )
    parser.add_argument(
        "--tokenizer-dir", help="the vocabulary files, if not in TOKENIZER_DIR"
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    job = jobs[args.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in job_params
    }
    write_table(
        job(build_session(), args.tables, **job_kwargs), args.output_dir, args.job
    )


if __name__ == "__main__":
    main()
