"""Batch tokenization using a tokenizer file from the `tokenizers` library."""

import os
import string
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from triplake.llm.arrays import lengths_to_offsets, sorted_unique, concat_ranges
from triplake.llm.batches import buffer_to_array, texts_to_buffer

# The lead bytes of all UTF-8 whitespace characters, plus the control characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# A run of Latin or Cyrillic letters, which the byte-level BPE pre-tokenizer does not split.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"
# The representation of the zero byte in a byte-level vocabulary.
_ZERO_BYTE = "Ā"
_PIECES_PER_STRING = 32
_STRINGS_PER_CALL = 64
# Pieces are cached in first-seen order up to this size, which covers all the common ones.
_MAX_CACHE_BYTES = 6 << 20


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer definition from `folder`, which defaults to `$TOKENIZER_DIR`.

    Operators ship the returned string with their tasks, so executors do not need the file.
    """
    with open(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8"
    ) as file:
        return file.read()


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `ids` at `offsets` into binary values readable by `numpy.frombuffer(value, "<u4")`."""
    return buffer_to_array(ids.astype("<u4"), 4 * offsets)


class _EncodedBatch(NamedTuple):
    pieces: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


class Encoder:
    """Batched `Tokenizer.encode(text, add_special_tokens=False)` without truncation or padding.

    Byte-level BPE never merges across the space or newline before a word, or between a word and its
    trailing punctuation. Texts are therefore split into pieces at those boundaries, and only
    uncached pieces are encoded. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        vocabulary = self._tokenizer.get_vocab()
        self.id_limit = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.id_limit, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._opens_word = np.ones(256, bool)
        self._opens_word[_WHITESPACE_LEAD_BYTES] = False
        self._is_mark = np.isin(np.arange(256), list(string.punctuation.encode()))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
            self._opens_word[added_token.content.encode()[0]] = False
            self._is_mark[list(added_token.content.encode())] = False
        self._by_pieces = _is_plain_byte_bpe(self._tokenizer)
        self._merges_only = Tokenizer(self._tokenizer.model)
        self._merges_only.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._seen = _EncodedBatch(
            pa.array([], pa.binary()), np.empty(0, np.int32), lengths_to_offsets([])
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and per-text offsets."""
        if self._by_pieces:
            ids, offsets = self._encode_pieces(texts)
        else:
            ids, offsets = _encode_full_texts(self._tokenizer, texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def spellings(self) -> list[str]:
        """Return the decoded text of every token id."""
        return self._tokenizer.decode_batch(
            [[token_id] for token_id in range(self.id_limit)]
        )

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = texts_to_buffer(texts)
        spaces, newlines = (
            self._before_words(data, text_offsets, sep) for sep in b" \n"
        )
        splits = [
            text_offsets,
            spaces,
            newlines,
            newlines + 1,
            self._marks_after_letters(data),
        ]
        splits = sorted_unique(np.concatenate(splits))
        piece_indices, (_, ids, offsets) = self._number(buffer_to_array(data, splits))
        lengths = np.diff(offsets)[piece_indices]
        token_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(splits, text_offsets)
        ]
        return ids[concat_ranges(offsets[piece_indices], lengths)], token_offsets

    def _number(self, pieces: pa.Array) -> tuple[np.ndarray, _EncodedBatch]:
        """Dictionary-encode `pieces`, tokenize the uncached ones and update the cache.

        Returns each piece's dictionary index and the tokenized dictionary of cached and new pieces.
        """
        cache = self._seen
        dict_array = pa.concat_arrays([cache.pieces, pieces]).dictionary_encode()
        ids, offsets = self._encode_distinct(dict_array.dictionary[len(cache.pieces) :])
        ids = np.append(cache.ids, ids)
        offsets = np.append(cache.bounds, len(cache.ids) + offsets[1:])
        n_cached = np.searchsorted(
            texts_to_buffer(dict_array.dictionary)[1][1:], _MAX_CACHE_BYTES
        )
        self._seen = _EncodedBatch(
            dict_array.dictionary[:n_cached],
            ids[: offsets[n_cached]],
            offsets[: n_cached + 1],
        )
        piece_indices = dict_array.indices.to_numpy()[len(cache.pieces) :]
        return piece_indices, _EncodedBatch(dict_array.dictionary, ids, offsets)

    def _encode_distinct(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_word = np.asarray(
            pc.match_substring_regex(pieces.cast(pa.string()), _SINGLE_WORD_PATTERN)
        )
        encoded_words = self._encode_words(pieces.filter(is_word))
        encoded_others = self._encode_others(pieces.filter(~is_word))
        ids, lengths = map(np.concatenate, zip(encoded_words, encoded_others))
        order = (
            np.where(is_word, is_word.cumsum(), is_word.sum() + (~is_word).cumsum()) - 1
        )
        return ids[
            concat_ranges(lengths_to_offsets(lengths)[order], lengths[order])
        ], lengths_to_offsets(lengths[order])

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-word token counts.

        Words are delimited with zero bytes, which BPE never merges.
        """
        data, offsets = texts_to_buffer(words)
        delimited = np.insert(np.frombuffer(data, np.uint8), offsets[1:], 0)
        chunk_starts = (offsets + np.arange(len(offsets)))[:-1:_PIECES_PER_STRING]
        ids, _ = _encode_full_texts(
            self._merges_only,
            buffer_to_array(delimited, np.append(chunk_starts, len(delimited))),
        )
        word_ends = np.flatnonzero(ids == self._tokenizer.token_to_id(_ZERO_BYTE))
        return np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1

    def _encode_others(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-piece token counts for arbitrary pieces.

        Piece boundaries are recovered from the byte lengths of the tokens.
        """
        data, offsets = texts_to_buffer(pieces)
        can_concat = np.isin(
            offsets[:-1], self._before_words(data, offsets, ord(" ")), kind="table"
        )
        can_concat[::_PIECES_PER_STRING] = False
        ids, _ = _encode_full_texts(
            self._tokenizer,
            buffer_to_array(data, offsets[np.append(~can_concat, True)]),
        )
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _before_words(self, data: bytes, offsets: np.ndarray, sep: int) -> np.ndarray:
        """Find where the byte `sep` directly precedes a word, with no `offsets` boundary between."""
        byte_values = np.frombuffer(data, np.uint8)
        positions = np.flatnonzero(byte_values[:-1] == sep)
        return positions[
            self._opens_word[byte_values[positions + 1]]
            & ~np.isin(positions + 1, offsets, kind="table")
        ]

    def _marks_after_letters(self, data: bytes) -> np.ndarray:
        punct_positions = 1 + np.flatnonzero(
            np.frombuffer(data.translate(self._is_mark), bool)[1:]
        )
        prev_bytes = np.frombuffer(data.lower(), np.uint8)[punct_positions - 1]
        return punct_positions[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))]


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    strings = texts.cast(pa.large_string()).to_pylist()
    encodings = chain.from_iterable(
        tokenizer.encode_batch_fast(
            strings[start : start + _STRINGS_PER_CALL], add_special_tokens=False
        )
        for start in range(0, len(strings), _STRINGS_PER_CALL)
    )
    ids = [np.array(encoding.ids, np.int32) for encoding in encodings]
    return np.concatenate([np.empty(0, np.int32), *ids]), lengths_to_offsets(
        list(map(len, ids))
    )


def _is_plain_byte_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether tokens map exactly to the input bytes and never span a piece boundary."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and not model.ignore_merges
        and not any(
            _ZERO_BYTE in token for token in tokenizer.get_vocab() if len(token) > 1
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(token.content.isalpha() for token in added_tokens)
        and not any(sep in token.content for token in added_tokens for sep in " \n")
    )
