"""Tests for language identification and toxicity grading: gradients, held-out accuracy and edge cases."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchwright.llm import ordinal, toxicity
from batchwright.llm.byte_cnn import ByteNetwork, split_into_windows
from batchwright.llm.corpus import count_by_label, sample_per_label
from batchwright.llm.language_id import LanguageIdentifier, fit_language_identifier
from batchwright.llm.ordinal import OrdinalModel, SparseRows
from batchwright.llm.toxicity import ToxicityModel, fit_toxicity_model
from tests.llm.corpora import make_edge_case_docs, make_df, make_text
from tests.support import rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
GRADES_SCHEMA = "doc_id long, grade int"
# Synthetic languages and toxic words.
ALPHABETS = {"aa": "abcdefgh", "bb": "abcdeijk", "cc": "abcñöß語"}
TOXIC_WORDS = ["zorblat", "grumpöx", "snarvik"]


@pytest.fixture(scope="module")
def identifier(spark):
    docs = [
        (n, make_text(n, 50, ALPHABETS[lang]), lang)
        for n in range(30)
        for lang in ALPHABETS
    ]
    return fit_language_identifier(
        make_df(
            spark, [*docs, *make_edge_case_docs(), (1, None, "aa")], LABELLED_SCHEMA
        ),
        20,
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = vars(ByteNetwork.untrained(3, rng)).values()
    network = ByteNetwork(*(weights.astype(float) for weights in initial_weights))
    windows, _ = split_into_windows([rng.bytes(128) for _ in range(3)])
    classes = np.arange(3)

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[classes, classes]).mean()

    for weights, gradient in zip(
        vars(network).values(), network.gradients(windows, classes)
    ):
        step = (
            1e-7
            * rng.normal(size=weights.shape)
            * ((weights != 0) | (weights.ndim == 1))
        )
        loss_before = compute_loss()
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_identifies_language_of_unseen_texts_using_all_windows(spark, identifier):
    docs = [
        (n, make_text(n, 30, ALPHABETS[lang]), lang)
        for n in range(100, 140)
        for lang in ALPHABETS
    ]
    docs.append(
        (
            0,
            f"{make_text(1, 300, ALPHABETS['aa'])} {make_text(2, 900, ALPHABETS['bb'])}",
            "bb",
        )
    )
    actual = rows(
        identifier.identify(make_df(spark, docs, LABELLED_SCHEMA)),
        "score",
        "lang",
        "lang_pred",
    )
    assert all(lang == predicted for _, lang, predicted in actual)
    assert actual[0][0] == pytest.approx(0.75, abs=0.03)
    assert actual[-1][0] <= 1


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, identifier):
    input_df = make_df(
        spark, [*make_edge_case_docs(), (1, "12 + ½ 🙂"), (2, "語")], LABELLED_SCHEMA
    )
    actual = rows(identifier.identify(input_df), "text", "lang_pred", "score")
    assert len(actual) == input_df.count()
    for text, predicted, score in actual:
        assert (
            any(map(str.isalpha, text or "")) == (predicted in ALPHABETS) == (score > 0)
        )
    filtered_df = identifier.keep_identified(input_df, min_score=0.6)
    assert filtered_df.columns == input_df.columns
    assert rows(filtered_df, "text") == [
        (text,) for text, _, score in actual if score >= 0.6
    ]


@pytest.mark.parametrize("docs", [[], [(1, "words", None), (2, "42", "aa")]])
def test_language_is_undetermined_without_usable_training_data(spark, docs):
    input_df = make_df(spark, docs, LABELLED_SCHEMA)
    untrained = fit_language_identifier(input_df)
    assert rows(untrained.identify(input_df), "lang_pred", "score") == [
        ("und", 0.0)
    ] * len(docs)
    assert rows(untrained.keep_identified(input_df), "doc_id") == [
        doc[:1] for doc in docs[:1]
    ]


def test_ordinal_regression_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([0.0, 1.0, 2.0, 3.0])
    thresholds = np.array([1.0, 2.5, 5.0])
    feature_mask = rng.random((20_000, 4)) < 0.4
    latent = feature_mask @ weights + rng.logistic(size=len(feature_mask))
    features = SparseRows(len(feature_mask), *feature_mask.nonzero())
    model = OrdinalModel.fit(
        features, 4, thresholds.searchsorted(latent), np.ones(20_000), 0.5
    )
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)


def insulting(own: int) -> tuple[int, str]:
    """Return a (doc_id, text) row with ID `own` whose text ends in `own % 4` distinct toxic words."""
    toxic_words = random.Random(own).sample(TOXIC_WORDS, own % 4)
    return own, make_text(own, 40, "abc") + "".join(
        f" “{word.upper()}”!" for word in toxic_words
    )


def test_predicts_grades_of_unseen_documents(spark):
    docs_df = make_df(spark, [*map(insulting, range(400)), *make_edge_case_docs()])
    labels = [(n, n % 4) for n in range(300)] + [
        (1, 0),
        (None, 3),
        (2, None),
        (9008, 0),
        (777, 1),
    ]
    model = fit_toxicity_model(
        docs_df, make_df(spark, labels, GRADES_SCHEMA), docs_per_grade=60
    )
    actual = rows(model.grade(docs_df), "doc_id", "grade", "severity", "toxic")
    assert len(actual) == docs_df.count()
    for doc_id, grade, severity, toxic in actual:
        expected = doc_id % 4 if doc_id in range(400) else 0
        assert (grade, toxic) == (expected, expected > 0)
        assert severity == pytest.approx(expected, abs=0.3)


def test_splits_binary_labels_into_grades_and_detects_toxicity_in_long_texts(spark):
    docs_df = make_df(
        spark,
        [
            *map(insulting, range(300)),
            (1001, f"{make_text(1, 30_000)} {TOXIC_WORDS[0]}"),
        ],
    )
    labels_df = make_df(spark, [(n, int(n % 4 > 0)) for n in range(200)], GRADES_SCHEMA)
    graded_df = fit_toxicity_model(docs_df, labels_df, split_top_grade=True).grade(
        docs_df
    )
    assert {
        (doc_id % 4, grade) for doc_id, grade in rows(graded_df, "doc_id", "grade")
    } == {
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 2),
    }


def test_learns_every_toxic_word_in_large_vocabulary(spark):
    # Synthetic toxic words, each appearing in four texts.
    toxic_words = [f"zorblat{n}" for n in range(2500)]
    texts = [
        f"{word} note{n}" for n, word in enumerate(toxic_words * 4 + ["kind"] * 15_000)
    ]
    labels_df = make_df(
        spark,
        [(n, int(n < 4 * len(toxic_words))) for n in range(len(texts))],
        GRADES_SCHEMA,
    )
    model = fit_toxicity_model(make_df(spark, list(enumerate(texts))), labels_df)
    graded_df = model.grade(make_df(spark, list(enumerate(["kind", *toxic_words]))))
    assert rows(graded_df.where("toxic"), "text") == sorted(
        (word,) for word in toxic_words
    )


@pytest.mark.parametrize("docs_per_grade", [100, toxicity.DOCS_PER_GRADE])
def test_labelled_duplicates_of_long_toxic_text_do_not_lower_recall(
    spark, docs_per_grade
):
    long_text = f"{make_text(1, 2000)} {TOXIC_WORDS[0]}"
    held_out_df = make_df(spark, [*map(insulting, range(300, 400))])

    def fit_and_predict(n_copies: int) -> list[tuple]:
        duplicate_ids = range(1000, 1000 + n_copies)
        docs_df = make_df(
            spark,
            [*map(insulting, range(300)), *((n, long_text) for n in duplicate_ids)],
        )
        labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
            (n, 1) for n in duplicate_ids
        ]
        model = fit_toxicity_model(
            docs_df,
            make_df(spark, labels, GRADES_SCHEMA),
            docs_per_grade=docs_per_grade,
        )
        return rows(model.grade(held_out_df), "doc_id", "toxic", "p_toxic")

    predictions = fit_and_predict(3000)
    assert all(toxic == (doc_id % 4 > 0) for doc_id, toxic, _ in predictions)
    assert predictions == fit_and_predict(1)


def test_split_grades_are_independent_of_working_set_growth(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_MIN_NEW_WORDS", 3)
    docs_df = make_df(spark, [*map(insulting, range(300))])
    labels_df = make_df(spark, [(n, int(n % 4 > 0)) for n in range(200)], GRADES_SCHEMA)
    graded_df = fit_toxicity_model(docs_df, labels_df, split_top_grade=True).grade(
        docs_df
    )
    assert rows(graded_df, "doc_id", "grade") == [
        (n, (0, 1, 1, 2)[n % 4]) for n in range(300)
    ]


def test_distributed_fit_matches_driver_side_fit(spark, monkeypatch):
    docs_df = make_df(spark, [*map(insulting, range(200)), (200, None)])
    labels_df = make_df(spark, [(n, int(n % 4 > 0)) for n in range(201)], GRADES_SCHEMA)
    # Each distributed step runs a Spark job, and a few steps are enough to show that the sums match.
    monkeypatch.setattr(ordinal, "_STEPS", 4)
    driver_model = fit_toxicity_model(docs_df, labels_df, split_top_grade=True)
    monkeypatch.setattr(toxicity, "MAX_COLLECTED_ONES", 0)
    monkeypatch.setattr(toxicity, "_ONES_PER_BLOCK", 100)
    distributed_model = fit_toxicity_model(docs_df, labels_df, split_top_grade=True)
    assert distributed_model.words.tolist() == driver_model.words.tolist()
    assert distributed_model.regression.weights == pytest.approx(
        driver_model.regression.weights
    )
    assert distributed_model.regression.thresholds == pytest.approx(
        driver_model.regression.thresholds
    )
    assert len(distributed_model.regression.thresholds) == 2


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(5, 1)]])
def test_predicts_non_toxic_without_toxic_training_examples(spark, labels):
    docs_df = make_df(spark, [insulting(1)])
    model = fit_toxicity_model(docs_df, make_df(spark, labels, GRADES_SCHEMA))
    assert rows(model.grade(docs_df), "severity", "toxic") == [(0.0, False)]
    assert rows(model.grade(docs_df.limit(0))) == []


def test_save_and_load_preserve_predictions(spark, identifier, tmp_path):
    docs_df = make_df(spark, [*map(insulting, range(40)), (None, None)])
    for name, original in {
        "trained": identifier,
        "blank": LanguageIdentifier([], None),
    }.items():
        original.save(spark, str(tmp_path / name))
        loaded = LanguageIdentifier.load(spark, str(tmp_path / name))
        assert rows(loaded.identify(docs_df)) == rows(original.identify(docs_df))

    model = fit_toxicity_model(
        docs_df, make_df(spark, [(n, n % 4) for n in range(40)], GRADES_SCHEMA)
    )
    model.save(spark, str(tmp_path / "toxicity"))
    loaded = ToxicityModel.load(spark, str(tmp_path / "toxicity"))
    assert rows(loaded.grade(docs_df)) == rows(model.grade(docs_df))


def test_stratified_sample_is_bounded_deterministic_and_keeps_all_rare_label_rows(
    spark,
):
    labelled_df = spark.range(20_000).selectExpr("id", "CAST(id < 40 AS int) AS label")
    counts = count_by_label(labelled_df)
    sample = rows(sample_per_label(labelled_df, counts, 510, F.col("id")))
    sample_sizes = Counter(label for _, label in sample)
    assert 480 <= sample_sizes[0] <= 510 and sample_sizes[1] == 40
    assert (
        rows(sample_per_label(labelled_df.repartition(5), counts, 510, F.col("id")))
        == sample
    )
