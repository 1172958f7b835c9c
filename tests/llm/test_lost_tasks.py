"""Verify that task failures and retries do not change operator results."""

import random

import pytest
from pyspark import TaskContext

from tests.llm import corpus, plain
from triplake.llm.jaccard import similar_groups
from triplake.llm.packing import pack
from triplake.llm.repeats import remove_repeats
from triplake.llm.token_store import read_tokens, write_tokens
from triplake.sources.scratch import ScratchFolder


def _round_trip_tokens(docs, tokenizer):
    path = ScratchFolder(docs.sparkSession).location
    write_tokens(docs, path, tokenizer, end_id=2, shard_bytes=30_000)
    return read_tokens(docs.sparkSession, path)


OPERATORS = {
    "groups": lambda docs, _: similar_groups(docs),
    "repeats": lambda docs, _: remove_repeats(docs),
    "store": _round_trip_tokens,
    "packing": lambda docs, tokenizer: pack(
        docs, tokenizer, end_id=0, range_bytes=30_000
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_after_partial_output_preserve_results(
    spark, tokenizer, monkeypatch, name
):
    rng = random.Random(1)
    texts = [corpus.prose(rng, 120) for _ in range(40)]
    texts += [
        corpus.apply_random_edits(rng, rng.choice(texts[:5]), rng.randrange(3))
        for _ in range(40)
    ]
    docs = corpus.documents(spark, list(enumerate(texts))).select("doc_id", "text")
    expected = plain.collect_row_counts(OPERATORS[name](docs, tokenizer))
    original_map_in_arrow = type(docs).mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            for batch in func(batches):
                yield batch
                if TaskContext.get().attemptNumber() == 0:
                    raise RuntimeError("simulated loss of a task")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", flaky_map_in_arrow)
    assert plain.collect_row_counts(OPERATORS[name](docs, tokenizer)) == expected
