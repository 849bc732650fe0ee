"""Test the array helpers and succinct data structures against plain Python references."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from batchwright.llm.arrays import lengths_to_offsets, argsort_rows, hash_words
from batchwright.llm.lm import trie as tries
from batchwright.llm.lm.elias_fano import VALUES_PER_PAGE, EliasFano
from batchwright.llm.parcels import PackedMessageFormat
from batchwright.llm.perfect_hash import PerfectHash
from batchwright.llm.suffix_array import build_suffix_arrays

default_settings = settings(deadline=None, database=None)


def texts_strategy(alphabet: bytes, max_size: int):
    return st.lists(
        st.lists(st.sampled_from(alphabet), max_size=max_size).map(bytes), max_size=5
    )


@default_settings
@given(texts_strategy(b"aaaaAB\x00 \t\x1c", 60))
def test_word_hashes_match_only_for_equal_words(texts):
    hashes, counts = hash_words(texts)
    words = [word for text in texts for word in text.lower().split()]
    assert counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, hashes.tolist())))
        == len(set(words))
        == len(set(hashes.tolist()))
    )


@default_settings
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 7, 2**30, 2**62])] * 3)))
def test_argsort_rows_is_stable_with_packed_and_unpacked_keys(rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    assert argsort_rows(*columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


@settings(default_settings, max_examples=300)
@given(texts_strategy(b"ab\x00\xff", 50) | texts_strategy(b"aaab", 90))
def test_suffix_arrays_equal_sorted_suffixes(texts):
    offsets = lengths_to_offsets([len(text) for text in texts])
    expected = [
        start + pos
        for start, text in zip(offsets, texts)
        for _, pos in sorted((text[pos:], pos) for pos in range(len(text)))
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


def test_packed_messages_preserve_record_order_within_shard():
    message_format = PackedMessageFormat([3, 8])
    columns = [np.array([2**24 - 1, 5, 0]), np.array([-1, 2**62, -(2**63)])]
    messages = message_format.send(7, np.array([4, 1, 4]), columns)
    assert messages["shard"].to_pylist() == [1, 4]
    assert message_format.sizes(messages).tolist() == [1, 2]
    assert np.array_equal(
        message_format.open(messages), [column[[1, 0, 2]] for column in columns]
    )


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_perfect_hash_is_minimal_and_compact(size):
    digests = b"".join(hashlib.sha256(b"%d" % n).digest() for n in range(size))
    keys = np.frombuffer(digests, "<u8").reshape(-1, 4)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert sum(perfect_hash.level_sizes) <= 4 * size + 128


@pytest.mark.parametrize("universe", [1, 1000, 10**7, 2**62])
@pytest.mark.parametrize("size", [1, VALUES_PER_PAGE, 3 * VALUES_PER_PAGE + 5])
def test_elias_fano_access_and_successor_search(universe, size):
    rng = np.random.default_rng(size)
    values = np.sort(rng.integers(0, universe, size))
    encoded = EliasFano.encode(values)
    positions = rng.permutation(size)
    assert np.array_equal(encoded.access(positions), values[positions])

    targets = np.concatenate([values, rng.integers(0, universe + 9, 500)])
    expected = np.minimum(
        values.searchsorted(np.minimum(targets, values[-1])), size - 1
    )
    assert np.array_equal(encoded.successors(targets), [expected, values[expected]])
    assert 8 * len(encoded.data) <= size * (np.log2(max(universe / size, 1)) + 3) + 256


@pytest.mark.parametrize("remote", [False, True])
def test_memory_mapped_trie_finds_only_stored_ngrams(tmp_path, monkeypatch, remote):
    if remote:
        filesystem = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
        monkeypatch.setattr(tries, "_locate", lambda uri: (filesystem, "model"))
    rng = np.random.default_rng(1)
    ngrams = np.unique(rng.integers(0, 30, (12_000, 3)), axis=0)
    tries.Trie.build(list(ngrams.T)).write(tmp_path.as_uri(), "shard")

    queries = rng.integers(0, 32, (5000, 3))
    index_by_ngram = {tuple(ngram): n for n, ngram in enumerate(ngrams)}
    with tries.mapped_trie(tmp_path.as_uri(), "shard") as trie:
        assert not any(array.flags.writeable for array in trie.arrays.values())
        leaves = trie.find(list(queries.T))[-1]
    assert leaves.tolist() == [
        index_by_ngram.get(tuple(ngram), tries.NOT_FOUND) for ngram in queries
    ]
