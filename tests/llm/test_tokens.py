import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm import corpus
from triplake.llm import perfect_hash
from triplake.llm.token_files import TokenFiles
from triplake.llm.token_store import read_tokens, write_tokens
from triplake.llm.tokenizer import Encoder, read_tokenizer

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "\x00",
    "'s",
]
EDGE_CASE_FRAGMENTS += [
    "'",
    "the",
    "é",
    "€",
    "日本",
    "🙂",
    "12",
    "!?",
    ".",
    ",",
    "<",
    "<|endoftext|>",
]
EDGE_CASE_FRAGMENTS += [
    "\n",
    "\r",
    "à",
    "×",
    "Straße",
    "слово",
    "$$$",
    "-",
    "|",
    "re",
    "Ā",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(1)
    definition = read_tokenizer(name)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(20_000)
    ]
    token_ids, offsets = Encoder(definition).encode(pa.array(texts), end_id=2)
    expected = Tokenizer.from_str(definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert [list(part) for part in np.split(token_ids, offsets[1:-1])] == [
        [*encoding.ids, 2] for encoding in expected
    ]


def test_encoder_output_is_independent_of_previous_calls(tokenizer, encode):
    encoder = Encoder(tokenizer)
    for text in ["", "word", "word", "?!", "a word?!\nword", "", "12 word 12"]:
        assert encoder.encode(pa.array([text]), end_id=2)[0].tolist() == [
            *encode(text),
            2,
        ]


@pytest.mark.parametrize("size", [0, 1, 2, 64, 50_000])
def test_hash_function_is_minimal_and_perfect(size):
    keys = np.stack([np.arange(size) // 3 * 2**40, np.arange(size) % 3], axis=1)
    level_words, words = perfect_hash.build(keys)
    assert sorted(perfect_hash.lookup_indices(keys, level_words, words.take)) == list(
        range(size)
    )
    assert 64 * len(words) <= 4 * size + 512


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    doc_ids = [*rng.sample(range(1, 5000), 150), *[77] * 80, 0]
    return [
        *((doc_id, corpus.prose(rng, 200)) for doc_id in doc_ids),
        *corpus.edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, tokenizer, rows):
    store_dir = tmp_path_factory.mktemp("tokens") / "a store #1"
    docs = corpus.documents(spark, rows)
    write_tokens(
        docs,
        str(store_dir),
        tokenizer,
        end_id=2,
        shard_bytes=60_000,
        index_part_keys=40,
    )
    return store_dir


def test_round_trip_in_doc_id_order(spark, folder, rows, encode):
    stored = read_tokens(spark, str(folder)).orderBy("start").collect()
    token_lists = [np.frombuffer(row.ids, "<u4").tolist() for row in stored]
    assert Counter(
        (row.doc_id, *token_ids) for row, token_ids in zip(stored, token_lists)
    ) == Counter((doc_id, *encode(text), 2) for doc_id, text in rows)
    keys = [(row.doc_id is not None, row.doc_id or 0, row["copy"]) for row in stored]
    assert keys == sorted(set(keys))
    assert [row.start for row in stored] == [
        0,
        *np.cumsum(list(map(len, token_lists)))[:-1],
    ]
    shards = sorted(folder.glob("shard-*.bin"))
    assert len(shards) > 5
    payload = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert np.array_equal(payload, np.concatenate(token_lists))


def test_key_lookup_without_spark(folder, rows, encode):
    store = TokenFiles.open(str(folder))
    for doc_id, num_copies in Counter(doc_id for doc_id, _ in rows).items():
        assert sorted(
            store.get(doc_id, copy_index).tolist() for copy_index in range(num_copies)
        ) == sorted([*encode(text), 2] for other_id, text in rows if other_id == doc_id)
        assert store.get(doc_id, num_copies) is None
    assert all(store.get(doc_id) is None for doc_id in range(10_000, 10_500))


def test_unknown_keys_return_no_rows(spark, folder):
    keys = spark.createDataFrame(
        [(9004, 0), (9004, 0), (9004, 1), (-5, 0)], "doc_id int, copy int"
    )
    assert [row.doc_id for row in read_tokens(spark, str(folder), keys).collect()] == [
        9004
    ]


def test_refuses_to_overwrite_existing_store(spark, folder, tokenizer):
    with pytest.raises(FileExistsError):
        write_tokens(corpus.documents(spark, []), str(folder), tokenizer, end_id=2)


def test_supports_token_ids_above_uint16_range(spark, tmp_path, tokenizer, encode):
    store = write_tokens(
        corpus.documents(spark, [(1, "Hello")]), str(tmp_path), tokenizer, 70_000
    )
    assert store.get(1).tolist() == [*encode("Hello"), 70_000]


def test_handles_empty_corpus(spark, tmp_path, tokenizer):
    store = write_tokens(
        corpus.documents(spark, []), str(tmp_path), tokenizer, end_id=2
    )
    assert store.get(1) is None
    assert read_tokens(spark, str(tmp_path)).isEmpty()
