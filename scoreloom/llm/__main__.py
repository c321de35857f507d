"""Run a corpus job on a folder of Parquet tables, and publish its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from scoreloom.llm import jobs
from scoreloom.session import build_session
from scoreloom.sources.versions import get_current_folder, publish_table

_JOBS = (
    jobs.document_fingerprints,
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.pages_without_boilerplate,
    jobs.url_verdicts,
    jobs.toxicity_scores,
    jobs.bpe_round_trip,
    jobs.token_counts,
    jobs.packed_sequences,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job and print its output folder."""
    jobs_by_name = {job.__name__: job for job in _JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m scoreloom.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = spark or build_session()
    publish_table(jobs_by_name[args.job](spark, args.data_dir), args.output)
    print(get_current_folder(spark, args.output))


if __name__ == "__main__":
    main()
