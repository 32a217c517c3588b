"""Command-line interface for the corpus jobs. See ``python -m textpulse.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from textpulse.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.quality_scores,
        jobs.toxicity_scores,
        jobs.license_scan,
        jobs.exact_dedup,
        jobs.simhash_near_dedup,
        jobs.suffix_array_dedup,
        jobs.embedding_near_dedup,
        jobs.source_mix,
        jobs.byte_bpe_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in the session configured by ``spark-submit``, or a local one, and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "python -m textpulse.llm",
        epilog="jobs:\n"
        + "\n".join(
            f"  {name}\n      {job.__doc__.splitlines()[0]}"
            for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="folder of Parquet tables")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    JOBS[args.job](SparkSession.builder.getOrCreate(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
