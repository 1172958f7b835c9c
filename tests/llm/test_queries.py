"""Tests for the named queries and the pipeline on sample, edge-case and empty corpora."""

import html
import random
import re
import zlib
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.comparison import assert_matches_sql
from tests.faults import stopping_at
from tests.llm import corpus, plain
from triplake.llm import queries, specs
from triplake.llm.__main__ import main


@pytest.fixture
def sample(data_dir):
    return str(data_dir / "sf0.01")


def collect_table(spark, corpus_dir, name):
    return queries.read_table(spark, corpus_dir, name).collect()


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def test_repeated_passages(spark, sample):
    assert_matches_sql(
        queries.repeated_passages(spark, sample), specs.REPEATED_PASSAGES_SQL, sample
    )


def test_jaccard_groups(spark, sample):
    assert_matches_sql(
        queries.jaccard_groups(spark, sample), specs.JACCARD_GROUPS_SQL, sample
    )


def test_quality_scores_on_held_out_labels(spark, sample):
    labels = queries.read_table(spark, sample, "labels")
    rows = queries.quality_scores(spark, sample).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.97
    )


def test_page_articles(spark, sample):
    def extract_article(page_html):
        blocks = re.split(
            r"<[^>]+>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        return "\n".join(filter(None, lines))

    assert plain.collect_row_counts(
        queries.page_articles(spark, sample), "page_id", "text"
    ) == Counter(
        (page.page_id, extract_article(page.html))
        for page in collect_table(spark, sample, "pages")
    )


def test_licence_findings(spark, sample):
    licence_markers = {
        "apache": "Apache License",
        "cc-by-nc": "CC BY-NC",
        "gpl": "GNU General Public",
        "mit": "MIT License",
        "proprietary": "All rights reserved",
    }
    findings = queries.licence_findings(spark, sample).collect()
    assert not any(row.needs_review for row in findings)
    assert {row.doc_id: row.licences for row in findings} == {
        doc.doc_id: [
            family for family, marker in licence_markers.items() if marker in doc.text
        ]
        for doc in collect_table(spark, sample, "documents")
    }


def test_checksums_of_stored_and_packed_tokens(spark, sample, encode):
    tokens_by_doc = {
        doc.doc_id: encode(doc.text)
        for doc in collect_table(spark, sample, "documents")
    }
    stored = queries.stored_tokens(spark, sample).collect()
    assert {row.doc_id: row.ids_crc32 for row in stored} == {
        doc_id: checksum([*token_ids, 2]) for doc_id, token_ids in tokens_by_doc.items()
    }
    pieces = queries.packed_pieces(spark, sample).collect()
    for piece in pieces:
        assert piece.ids_crc32 == checksum(
            [*tokens_by_doc[piece.doc_id], 0][piece.start :][: piece.length]
        )
    capacity = 1024 * len({piece.sequence_id for piece in pieces})
    total_tokens = sum(row.n_tokens for row in stored)
    assert sum(piece.length for piece in pieces) == total_tokens > 0.99 * capacity


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.balanced_mix])
def test_returns_one_row_per_document_without_python_udfs(spark, sample, query):
    result = query(spark, sample)
    assert plain.collect_row_counts(result, "doc_id") == Counter(
        (doc.doc_id,) for doc in collect_table(spark, sample, "documents")
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_cli_writes_query_result(spark, sample, tmp_path):
    main(["embedding_groups", sample, str(tmp_path / "groups")], spark)
    output_df = spark.read.parquet(str(tmp_path / "groups"))
    assert output_df.count() == len(collect_table(spark, sample, "embeddings"))


def write_corpus(spark, corpus_dir, rows, labels):
    corpus.documents(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    clean = {doc_id: corpus.prose(rng, 150) for doc_id in range(100, 400)}
    junk = {doc_id: corpus.junk(rng, 100) for doc_id in range(400, 460)}
    passage = corpus.prose(rng, 55)
    prefixes = [corpus.prose(rng, 60) for _ in range(2)]
    duplicates = {500: clean[100], 501: clean[101] + " again"}
    duplicates |= {
        502: f"{prefixes[0]}\n{passage}",
        503: f"{prefixes[1]} {passage}",
        504: passage,
    }
    rows = [
        *(clean | junk | duplicates).items(),
        *corpus.edge_case_rows()[:5],
        *corpus.edge_case_rows()[6:],
    ]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(100, 445)]
    corpus_dir = write_corpus(spark, tmp_path, rows, labels)

    docs = queries.read_table(spark, corpus_dir, "documents")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}.parquet")
        previous_docs = docs
        docs = queries.read_table(spark, corpus_dir, name)
        assert docs.dtypes == previous_docs.dtypes
        assert docs.where("n_chars != length(text) OR n_removed != 'extra'").isEmpty()
        stage_outputs.append(plain.collect_row_counts(docs, "doc_id", "text"))
    filtered, deduplicated, trimmed, mixed = stage_outputs

    passing_rows = (
        row for row in rows if row[0] not in junk and not plain.text_counts(row[1])[-1]
    )
    assert filtered == Counter(passing_rows)
    assert [doc_id for doc_id, _ in sorted(filtered - deduplicated)] == [500, 501, 9010]
    assert sorted(deduplicated - trimmed) == [
        (doc_id, duplicates[doc_id]) for doc_id in (502, 503, 504)
    ]
    assert sorted(trimmed - deduplicated) == [(502, prefixes[0]), (503, prefixes[1])]
    assert mixed < trimmed and 0.5 < mixed.total() / trimmed.total() < 0.7

    packed = corpus_pipeline.run(spark, corpus_dir).where("start = 0")
    assert plain.collect_row_counts(packed, "doc_id") == plain.collect_row_counts(
        docs, "doc_id"
    )


def test_pipeline_resumes_from_interrupted_stage(spark, sample, tmp_path):
    halve_stage = mock.Mock(
        side_effect=lambda _, docs, __: docs.where("doc_id % 2 = 0")
    )
    count_stage = mock.Mock(side_effect=lambda _, docs, __: docs.groupBy().count())
    with mock.patch.object(
        corpus_pipeline, "STAGES", [("halve", halve_stage), ("count", count_stage)]
    ):
        with stopping_at(DataFrameWriter, "parquet", call_no=2, after=True):
            corpus_pipeline.run_resumably(spark, sample, str(tmp_path))
        result = corpus_pipeline.run_resumably(spark, sample, str(tmp_path))
    even_id_count = sum(
        doc.doc_id % 2 == 0 for doc in collect_table(spark, sample, "documents")
    )
    assert result.collect() == [(even_id_count,)]
    assert (halve_stage.call_count, count_stage.call_count) == (1, 2)
    with pytest.raises(ValueError, match="another corpus"):
        corpus_pipeline.run_resumably(spark, f"{sample}-other", str(tmp_path))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
