"""Run one corpus operator on its full input table and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from triplake.llm import queries
from triplake.session import create_session_builder

_QUERIES = (
    "page_articles",
    "quality_verdicts",
    "quality_scores",
    "licence_findings",
    "jaccard_groups",
    "embedding_groups",
    "repeated_passages",
    "balanced_mix",
    "packed_pieces",
    "stored_tokens",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="triplake.llm", description=__doc__)
    parser.add_argument("query", choices=_QUERIES)
    parser.add_argument("corpus", help="folder with the Parquet tables")
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args(argv)
    query = getattr(queries, args.query)
    query(spark or create_session_builder().getOrCreate(), args.corpus).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
