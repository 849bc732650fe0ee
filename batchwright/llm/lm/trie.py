"""Elias-Fano trie (Pibiri and Venturini, 2017) and file format for one shard of n-grams.

Level `k` holds the distinct prefixes of `k + 1` words in sorted order, each represented by its last
word. `pointers` holds the offset of each parent node's first child. A child is stored as its word
id plus the last value of the preceding sibling range, which makes the whole level one increasing
sequence. A lookup adds the same base value to the word id and runs a successor search.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from batchwright.llm.arrays import to_list_array, lengths_to_offsets, find_run_bounds
from batchwright.llm.lm.elias_fano import EliasFano

NOT_FOUND = -1


@dataclass(frozen=True)
class Trie:
    """A trie stored as named arrays: each level's encoded pointers and words, plus per-node values."""

    arrays: dict[str, np.ndarray]

    @classmethod
    def build(cls, words: Sequence[np.ndarray], **values: np.ndarray) -> "Trie":
        """Build a trie from the n-gram columns `words`, whose rows must be sorted and distinct."""
        arrays = dict(values)
        parent_bounds = np.array([0, len(words[0])])
        for level, column in enumerate(words):
            node_bounds = find_run_bounds(*words[: level + 1])
            pointers = node_bounds.searchsorted(parent_bounds)
            word_sequence = np.concatenate([[0], column[node_bounds[:-1]] + 1])
            bases = lengths_to_offsets(word_sequence[pointers[1:]])[:-1]
            word_sequence[1:] += bases.repeat(np.diff(pointers))
            for name, sequence in (("pointers", pointers), ("words", word_sequence)):
                encoded_fields = vars(EliasFano.encode(sequence))
                arrays |= {
                    f"{name} {level} {field}": array
                    for field, array in encoded_fields.items()
                }
            parent_bounds = node_bounds
        return cls(arrays)

    def find(self, words: Sequence[np.ndarray]) -> list[np.ndarray]:
        """For each level, return the node index of each row's prefix, or `NOT_FOUND`."""
        path = [np.zeros(len(words[0]), np.int64)]
        for level, column in enumerate(words):
            matched_rows = (path[-1] != NOT_FOUND).nonzero()[0]
            children = np.full(len(column), NOT_FOUND)
            children[matched_rows] = self._children(
                level, path[-1][matched_rows], column[matched_rows]
            )
            path.append(children)
        return path[1:]

    def values(self, name: str, nodes: np.ndarray, default: int) -> np.ndarray:
        """Return each node's value from the array `name`, or `default` for `NOT_FOUND`."""
        values = np.full(len(nodes), default)
        values[nodes != NOT_FOUND] = self.arrays[name][nodes[nodes != NOT_FOUND]]
        return values

    def write(self, folder: str, name: str) -> None:
        """Write the trie to a temporary Arrow file and rename it to `name` once complete."""
        file_system, path = _locate(folder)
        file_system.create_dir(path)
        batch = pa.record_batch(
            {key: to_list_array(a, [len(a)]) for key, a in self.arrays.items()}
        )
        temp_path = f"{path}/.{uuid.uuid4().hex}.unfinished"
        with file_system.open_output_stream(temp_path) as file:
            with pa.ipc.new_file(file, batch.schema) as writer:
                writer.write_batch(batch)
        file_system.move(temp_path, f"{path}/{name}")

    def _children(
        self, level: int, parents: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        pointers, word_sequence = (
            self._sequence(name, level) for name in ("pointers", "words")
        )
        run_bounds = find_run_bounds(parents)
        run_parents = parents[run_bounds[:-1]]
        run_lengths = np.diff(run_bounds)
        starts, ends = pointers.access(
            np.concatenate([run_parents, run_parents + 1])
        ).reshape(2, -1)
        targets = word_sequence.access(starts).repeat(run_lengths) + words + 1
        positions, successor_values = word_sequence.successors(targets)
        is_child = (successor_values == targets) & (
            positions <= ends.repeat(run_lengths)
        )
        return np.where(is_child, positions - 1, NOT_FOUND)

    def _sequence(self, name: str, level: int) -> EliasFano:
        field_arrays = (
            self.arrays[f"{name} {level} {field.name}"] for field in fields(EliasFano)
        )
        return EliasFano(*field_arrays)


@contextmanager
def mapped_trie(folder: str, name: str) -> Iterator[Trie]:
    """Memory-map a stored trie, or read it into memory if the file system is not local."""
    file_system, path = _locate(folder)
    is_local = isinstance(file_system, LocalFileSystem)
    with (pa.memory_map if is_local else file_system.open_input_file)(
        f"{path}/{name}"
    ) as file:
        batch = pa.ipc.open_file(file).get_batch(0)
        yield Trie({key: batch[key].values.to_numpy() for key in batch.schema.names})


def _locate(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
