"""Detect texts outside the training languages from the byte trigrams of their words.

A classifier's probabilities only compare the training languages with each other. Checking whether
a word's trigrams match any of them does not depend on the number of languages.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from batchwright.llm.arrays import lengths_to_offsets

# Fraction of a text's words that may be names, quotations or code.
TOLERATED_FRACTION = 0.25

_STANDARD_ERRORS = 2
_SPACE = ord(" ")
_LETTERS_ONLY_TRANSLATION = bytes(
    b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)
)
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7f\p{L}\p{M}]"


@dataclass(frozen=True)
class Spelling:
    """Byte trigram vocabulary of the training languages.

    Attributes:
        triples: every byte trigram seen in a word or at its boundaries, encoded as an integer.
        seen_in: a bitmask of the languages containing each trigram, plus a last row for unseen ones.
        novelty: per language, the expected fraction of its words that contain an unseen trigram.
    """

    triples: np.ndarray
    seen_in: np.ndarray
    novelty: np.ndarray

    @classmethod
    def learn(cls, samples: list[list[bytes]]) -> "Spelling":
        """Fit on sample texts of each language, estimating `novelty` from trigrams seen only once."""
        vocabularies, novelty = [], []
        for texts in samples:
            trigrams, word_starts, _ = _extract_byte_trigrams(texts)
            distinct, inverse, counts = np.unique(
                trigrams, return_inverse=True, return_counts=True
            )
            has_singleton = np.logical_or.reduceat(counts[inverse] == 1, word_starts)
            vocabularies.append(distinct)
            novelty.append((has_singleton.sum() + 1) / (len(has_singleton) + 1))
        trigrams = np.unique(np.concatenate(vocabularies))
        seen = np.stack(
            [
                np.append(np.isin(trigrams, distinct), False)
                for distinct in vocabularies
            ],
            axis=1,
        )
        return cls(trigrams, np.packbits(seen, axis=1), np.array(novelty))

    def is_foreign(self, texts: list[bytes], languages: np.ndarray) -> np.ndarray:
        """Return whether each text has significantly too many words that match no known language.

        The threshold depends on each text's most likely language, given in `languages`. A text may
        mix training languages, and a few unknown words are not enough evidence to flag it.
        """
        trigrams, word_starts, text_indices = _extract_byte_trigrams(texts)
        vocab_indices = pc.index_in(trigrams, pa.array(self.triples)).fill_null(
            len(self.triples)
        )
        is_known = np.bitwise_and.reduceat(
            self.seen_in.take(vocab_indices, axis=0), word_starts
        ).any(axis=1)
        n_words = np.bincount(text_indices, minlength=len(texts))
        n_unknown = np.bincount(text_indices[~is_known], minlength=len(texts))
        allowed_rate = 1 - (1 - self.novelty[languages]) * (1 - TOLERATED_FRACTION)
        std_error = np.sqrt(n_words * allowed_rate * (1 - allowed_rate))
        return n_unknown > n_words * allowed_rate + _STANDARD_ERRORS * std_error


def _extract_byte_trigrams(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the trigram around each lowercased word byte, and each word's offset and text index."""
    lowercased = pc.utf8_lower(
        pa.array([text.decode(errors="replace") for text in texts])
    )
    cleaned = (
        pc.replace_substring_regex(lowercased, _NON_ASCII_SYMBOL_PATTERN, " ")
        .cast(pa.binary())
        .to_pylist()
    )
    data = np.frombuffer(
        b" ".join([b"", *cleaned, b""]).translate(_LETTERS_ONLY_TRANSLATION), np.uint8
    )
    before = data[:-2]
    middle = data[1:-1]
    after = data[2:]
    in_word = middle != _SPACE
    trigrams = ((before.astype(np.int32) << 8 | middle) << 8 | after)[in_word]
    is_word_start = in_word & (before == _SPACE)
    text_ends = lengths_to_offsets([len(text) + 1 for text in cleaned])[1:]
    text_indices = text_ends.searchsorted(is_word_start.nonzero()[0], side="right")
    return trigrams, is_word_start[in_word].nonzero()[0], text_indices
