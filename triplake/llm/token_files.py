"""Token store file format, with key lookups that do not require Spark.

    manifest.json       the token id dtype and the number of index partitions; written last
    shard-NNNNNN.bin    raw little-endian token ids of consecutive documents, with no metadata
    index-NNNNNN.mph    a header of level sizes, a perfect hash function, and one slot per key

A key is a document id and a copy number, which distinguishes rows with the same id. A hash of the
key selects the index partition, that partition's perfect hash function selects the slot, and the
slot's fingerprint rejects unknown keys. Any location supported by `pyarrow.fs` can be used.
"""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from triplake.llm.arrays import mix64
from triplake.llm.perfect_hash import WORD_DTYPE, build, lookup_indices

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i4"), ("n_tokens", "<i4"), ("offset", "<i8")]
)

_HEADER_DTYPE = np.dtype([("level_words", "<u4", 64)])
_MANIFEST_FILE = "manifest.json"
# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}

# Reads records from an array in a file, given its byte offset, its dtype and the record positions.
_Fetch = Callable[[int, np.dtype, np.ndarray], np.ndarray]


def build_index_keys(doc_ids: pa.Array, copy_numbers: np.ndarray) -> np.ndarray:
    """Build one (id, copy number) row per key. A negative copy number marks a null id, not id 0."""
    is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    return np.stack(
        [
            doc_ids.fill_null(0).to_numpy(),
            np.where(is_null, ~copy_numbers, copy_numbers),
        ],
        axis=1,
    )


def _fingerprint_keys(keys: np.ndarray) -> np.ndarray:
    return mix64(keys[:, 0].astype(np.uint64) + mix64(keys[:, 1]))


def _resolve_path(folder: str, name: str) -> tuple[FileSystem, str]:
    scheme, colon, rest = folder.partition(":")
    file_system, path = FileSystem.from_uri(
        _SCHEME_ALIASES.get(scheme, scheme) + colon + rest
    )
    return file_system, f"{path}/{name}"


def _open_input_file(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_path(folder, name)
    return file_system.open_input_file(path)


@contextmanager
def _create_atomic_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so that task failures and reruns are safe."""
    file_system, path = _resolve_path(folder, name)
    temp_path = f"{path}.{uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path) as file:
        yield file
    file_system.move(temp_path, path)


@dataclass(frozen=True)
class TokenFiles:
    folder: str
    id_type: str
    index_parts: int

    @classmethod
    def open(cls, folder: str) -> Self:
        """Open the completed store in `folder`, given as an absolute path or a URI."""
        with _open_input_file(folder, _MANIFEST_FILE) as file:
            return cls(folder, **json.loads(file.read()))

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not found.

        A lookup takes a few small reads regardless of the store's size.
        """
        keys = build_index_keys(pa.array([doc_id], pa.int64()), np.array([copy]))
        with _open_input_file(self.folder, _index_name(self.parts_of(keys)[0])) as file:

            def fetch(
                base_offset: int, dtype: np.dtype, positions: np.ndarray
            ) -> np.ndarray:
                item_size = dtype.itemsize
                chunks = (
                    file.read_at(item_size, base_offset + item_size * int(pos))
                    for pos in positions
                )
                return np.frombuffer(b"".join(chunks), dtype)

            (slot,) = _find_slots(keys, fetch)
        if not slot["n_tokens"]:
            return None
        return self.read_ids(slot["shard"], slot["offset"], slot["n_tokens"])

    def parts_of(self, keys: np.ndarray) -> np.ndarray:
        return (mix64(_fingerprint_keys(keys)) % self.index_parts).astype(np.int64)

    def locate(self, part: int, keys: np.ndarray) -> np.ndarray:
        """Look up the slots for keys in one index partition. Unknown keys get `n_tokens` of 0."""
        with _open_input_file(self.folder, _index_name(part)) as file:
            content = file.read()

        def fetch(
            base_offset: int, dtype: np.dtype, positions: np.ndarray
        ) -> np.ndarray:
            return np.frombuffer(
                content, dtype, positions.max(initial=-1) + 1, base_offset
            )[positions]

        return _find_slots(keys, fetch)

    def read_ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        item_size = np.dtype(self.id_type).itemsize
        with _open_input_file(self.folder, _shard_name(shard)) as file:
            data = file.read_at(int(count) * item_size, int(offset) * item_size)
        return np.frombuffer(data, self.id_type, count)

    @contextmanager
    def create_shard(self, shard: int) -> Iterator[Callable[[np.ndarray], None]]:
        """Create a shard and yield a function that appends token ids to it."""
        with _create_atomic_file(self.folder, _shard_name(shard)) as file:
            yield lambda ids: file.write(ids.astype(self.id_type))

    def create_index(self, part: int, keys: np.ndarray, slots: np.ndarray) -> None:
        hash_function = build(keys)
        header = np.zeros(1, _HEADER_DTYPE)
        header["level_words"][
            0, : len(hash_function.level_words)
        ] = hash_function.level_words
        slot_indices = lookup_indices(
            keys, hash_function.level_words, hash_function.words.take
        )
        slot_table = np.empty_like(slots)
        slot_table[slot_indices] = slots
        slot_table["fingerprint"][slot_indices] = _fingerprint_keys(keys)
        with _create_atomic_file(self.folder, _index_name(part)) as file:
            for array in (header, hash_function.words, slot_table):
                file.write(array.tobytes())

    def create_manifest(self) -> None:
        manifest = {"id_type": self.id_type, "index_parts": self.index_parts}
        with _create_atomic_file(self.folder, _MANIFEST_FILE) as file:
            file.write(json.dumps(manifest).encode())


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def _index_name(part: int) -> str:
    return f"index-{part:06d}.mph"


def _find_slots(keys: np.ndarray, fetch: _Fetch) -> np.ndarray:
    (header,) = fetch(0, _HEADER_DTYPE, np.zeros(1, np.int64))
    level_words = [n_words for n_words in header["level_words"].tolist() if n_words]
    slot_indices = lookup_indices(
        keys,
        level_words,
        lambda positions: fetch(_HEADER_DTYPE.itemsize, WORD_DTYPE, positions),
    )
    slots = np.zeros(len(keys), SLOT_DTYPE)
    slots_offset = _HEADER_DTYPE.itemsize + WORD_DTYPE.itemsize * sum(level_words)
    slots[slot_indices >= 0] = fetch(
        slots_offset, SLOT_DTYPE, slot_indices[slot_indices >= 0]
    )
    slots[slots["fingerprint"] != _fingerprint_keys(keys)] = 0
    return slots
