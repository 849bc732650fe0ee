"""Language identification with a byte-level CNN trained on labelled documents."""

from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.errors import InputError
from batchwright.llm.arrays import lengths_to_offsets
from batchwright.llm.byte_cnn import (
    WINDOW_BYTES,
    ByteNetwork,
    get_unpadded_lengths,
    split_into_windows,
)
from batchwright.llm.corpus import (
    doc_id,
    count_by_label,
    map_texts,
    sample_per_label,
    text_bytes,
)
from batchwright.llm.model_files import load_arrays, save_arrays
from batchwright.llm.spelling import Spelling

UNDETERMINED = "und"
MIN_SCORE = 0.4
DOCS_PER_LANGUAGE = 1000
WINDOWS_PER_DOC = 8
STEPS_PER_LANGUAGE = 150

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network with its language labels and an optional spelling model."""

    languages: list[str]
    network: ByteNetwork | None
    spelling: Spelling | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageIdentifier":
        """Load an identifier previously saved to `path`."""
        weights = load_arrays(spark, path, "language")
        languages = weights.pop("languages").tolist()
        spelling = None
        if "triples" in weights:
            spelling = Spelling(
                *(weights.pop(field.name) for field in fields(Spelling))
            )
        return cls(languages, ByteNetwork(**weights) if weights else None, spelling)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the identifier to a new folder at `path`."""
        weights = vars(self.network) if self.network else {}
        weights = weights | (vars(self.spelling) if self.spelling else {})
        save_arrays(
            spark, path, "language", languages=np.array(self.languages, str), **weights
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language `lang_pred` and its probability `score`, using only `text`.

        The whole text is split into windows, and their probabilities are averaged, weighted by
        length. Ties go to the language that sorts first. Texts that are null or contain no letters
        get `und` with score 0, as do all texts if the model had no training data.
        """
        prediction = self._verdict()
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score")}
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = MIN_SCORE, drop_foreign: bool = False
    ) -> DataFrame:
        """Filter to rows whose predicted language scores at least `min_score`, adding no columns.

        The score is only relative to the training languages. `drop_foreign` also drops texts whose
        spelling matches none of them. If the model had no training data, only texts without
        letters are dropped.

        Raises:
            InputError: `drop_foreign` is set but the model was saved without a spelling model.
        """
        if self.network is None:
            return docs.where(F.col("text").rlike(_LETTER_PATTERN))
        if drop_foreign and self.spelling is None:
            raise InputError(
                "this language model cannot tell foreign texts; train it again"
            )
        score = self._verdict(drop_foreign)["score"]
        return docs.where((score > 0) & (score >= min_score))

    def _verdict(self, drop_foreign: bool = False) -> Column:
        predict = partial(self._predict, drop_foreign=drop_foreign)
        return map_texts(predict, "lang_pred string, score double", text_bytes())

    def _predict(self, texts: list[bytes], drop_foreign: bool) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = regex.compile(_LETTER_PATTERN).search
        valid_rows = [
            i
            for i, text in enumerate(texts)
            if has_letter(text.decode(errors="replace"))
        ]
        if valid_rows and self.network is not None:
            windows, window_counts = split_into_windows([texts[i] for i in valid_rows])
            weighted_probs = (
                self.network.probabilities(windows)
                * get_unpadded_lengths(windows)[:, None]
            )
            class_scores = np.add.reduceat(
                weighted_probs, lengths_to_offsets(window_counts)[:-1]
            )
            labels[valid_rows] = np.array(self.languages, object)[
                class_scores.argmax(axis=1)
            ]
            scores[valid_rows] = class_scores.max(axis=1) / class_scores.sum(axis=1)
            if drop_foreign:
                is_foreign = self.spelling.is_foreign(
                    [texts[i] for i in valid_rows], class_scores.argmax(axis=1)
                )
                scores[valid_rows] *= ~is_foreign
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_language_identifier(
    docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE
) -> LanguageIdentifier:
    """Train an identifier on `text` and `lang`, skipping null labels and texts without letters.

    The sample collected to the driver is bounded: at most `docs_per_language` documents per
    language, sampled by hash, and `WINDOWS_PER_DOC` evenly spaced windows per document.
    """
    label = F.col("lang").cast("string").alias("label")
    labelled_df = docs.select(doc_id(), "text", label).dropna(subset="label")
    label_counts = count_by_label(labelled_df)
    if not label_counts:
        return LanguageIdentifier([], None)
    sample_key = F.struct("doc_id", "text")
    sample_df = sample_per_label(
        labelled_df, label_counts, docs_per_language, sample_key
    )

    n_bytes = F.octet_length(text_bytes())
    stride = F.greatest(
        F.ceil(n_bytes / WINDOWS_PER_DOC).cast("int"), F.lit(WINDOW_BYTES)
    )
    examples = (
        sample_df.where(F.col("text").rlike(_LETTER_PATTERN))
        .withColumn("start", F.explode(F.sequence(F.lit(1), n_bytes, stride)))
        .select(
            "label",
            F.substring(text_bytes(), F.col("start"), WINDOW_BYTES).alias("window"),
        )
        .toArrow()
        .sort_by([("label", "ascending"), ("window", "ascending")])
    )
    if not len(examples):
        return LanguageIdentifier([], None)
    labels = examples["label"].combine_chunks().dictionary_encode()
    windows, _ = split_into_windows(examples["window"].to_pylist())
    n_steps = STEPS_PER_LANGUAGE * len(labels.dictionary)
    network = ByteNetwork.train(windows, labels.indices.to_numpy(), n_steps)
    languages = labels.dictionary.to_pylist()
    samples = [
        examples["window"].filter(pc.equal(examples["label"], lang))
        for lang in languages
    ]
    # Deduplicate windows, since duplicates would overstate how well a language's spelling is covered.
    spelling = Spelling.learn([sample.unique().to_pylist() for sample in samples])
    return LanguageIdentifier(languages, network, spelling)
