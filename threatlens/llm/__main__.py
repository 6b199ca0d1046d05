"""CLI for the corpus operators: ``python -m threatlens.llm NAME --data FOLDER --save FOLDER``."""

from __future__ import annotations

import argparse

from threatlens.llm import queries
from threatlens.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.language_id,
        queries.quality_rules,
        queries.toxicity_scores,
        queries.jaccard_join,
        queries.substring_dedup,
        queries.source_mix,
        queries.best_fit_packing,
        queries.bit_packed_tokens,
        queries.nearest_neighbours,
    )
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        prog="threatlens.llm",
        description="Run one corpus operator over its whole table.",
    )
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the input tables, one NAME.parquet each",
    )
    parser.add_argument(
        "--save", required=True, help="new folder to write the result to, as Parquet"
    )
    arguments = parser.parse_args()
    QUERIES[arguments.name](build_session(), arguments.data).write.parquet(
        arguments.save
    )
