"""Tests that texts in unknown languages are dropped, regardless of the number of training languages."""

import numpy as np
import pytest

from batchwright.errors import InputError
from batchwright.llm.language_id import LanguageIdentifier, fit_language_identifier
from batchwright.llm.spelling import Spelling
from corpus_pipeline import identify_languages
from tests.llm.corpora import make_df, make_text
from tests.support import rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages. The first unknown language shares half its letters with the training languages.
TRAINING_ALPHABETS = ["abcdefgh", "abcdeijk", "abclmnop", "abcñöß語"]
UNKNOWN_LANGUAGE_DOCS = [
    (1000, make_text(1, 60, "abcdwxyz"), None),
    (1001, make_text(2, 60, "абвгдежз"), None),
]


@pytest.mark.parametrize("n_languages", [1, 2, 4])
def test_drops_unknown_languages_and_keeps_unseen_texts_in_known_languages(
    spark, n_languages
):
    alphabets = TRAINING_ALPHABETS[:n_languages]
    valid_docs = [
        (n, make_text(n, 60, alphabet), alphabet if n < 30 else None)
        for n in range(50)
        for alphabet in alphabets
    ]
    valid_docs += [(50, make_text(50, 60, alphabets[0]).upper(), None)]
    valid_docs += [
        (
            51,
            f"{make_text(51, 200, alphabets[0])} {make_text(52, 150, alphabets[-1])}",
            None,
        )
    ]
    result_df = identify_languages(
        spark,
        make_df(spark, [*valid_docs, *UNKNOWN_LANGUAGE_DOCS], LABELLED_SCHEMA),
        "",
    )
    assert rows(result_df, "doc_id", "text") == sorted(doc[:2] for doc in valid_docs)


def test_known_language_with_large_character_set_is_not_flagged_as_foreign():
    alphabet = "".join(map(chr, range(0x4E00, 0x5E00)))
    texts = [make_text(n, 60, alphabet).encode() for n in range(40)]
    assert (
        not Spelling.learn([texts[:20]]).is_foreign(texts[20:], np.zeros(20, int)).any()
    )


def test_spelling_model_is_saved_with_language_identifier(spark, tmp_path):
    valid_docs = [(n, make_text(n, 60, TRAINING_ALPHABETS[0]), "aa") for n in range(30)]
    docs_df = make_df(spark, [*valid_docs, *UNKNOWN_LANGUAGE_DOCS], LABELLED_SCHEMA)
    fit_language_identifier(docs_df).save(spark, str(tmp_path / "model"))
    loaded_model = LanguageIdentifier.load(spark, str(tmp_path / "model"))
    assert (
        rows(
            loaded_model.keep_identified(docs_df, drop_foreign=True),
            "doc_id",
            "text",
            "lang",
        )
        == valid_docs
    )
    model_without_spelling = LanguageIdentifier(
        loaded_model.languages, loaded_model.network
    )
    with pytest.raises(InputError, match="train it again"):
        model_without_spelling.keep_identified(docs_df, drop_foreign=True)
