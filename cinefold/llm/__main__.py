"""Run one corpus job on the Parquet tables in a folder, and show or write the result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cinefold.llm import queries
from cinefold.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.toxicity_scores,
        queries.license_report,
        queries.url_verdicts,
        queries.contamination_report,
        queries.line_dedup_report,
        queries.substring_dedup_report,
        queries.simhash_groups,
        queries.embedding_groups,
        queries.packing_plan,
        queries.shard_manifest,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cinefold.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("folder", help="the folder of input tables")
    parser.add_argument("--output", help="a new folder for the result")
    arguments = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("cinefold-corpus")
    result = JOBS[arguments.job](spark, arguments.folder)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
