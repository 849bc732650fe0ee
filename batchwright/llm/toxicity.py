"""Grade toxicity with ordinal regression on binary bag-of-words features.

Spark samples the training texts and finds every word associated with higher grades. Feature
selection among those words is left to the L1 penalty. A small feature matrix is collected to the
driver for fitting; a large one stays on the cluster, where its gradients are aggregated. The model
then scores full texts on the executors.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.errors import InputError
from batchwright.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    find_run_bounds,
    chunk_by_size,
    hash_words,
)
from batchwright.llm.corpus import (
    MAX_LABELS,
    doc_id,
    count_by_label,
    map_texts,
    sample_per_label,
    text_digest,
)
from batchwright.llm.model_files import load_arrays, save_arrays
from batchwright.llm.ordinal import OrdinalModel, SparseRows
from batchwright.llm.scratch import scratch, settle
from batchwright.operators.joins import broadcast_if_small, lookup_join
from batchwright.operators.ordered import top_n_per_group

DOCS_PER_GRADE = 25_000
L1_PENALTY = 0.5
MAX_COLLECTED_ONES = 16_000_000

_ONES_PER_BLOCK = 1 << 16
_MIN_NEW_WORDS = 500

# Words are runs of letters and digits. ASCII delimiters are replaced with a byte translation table,
# non-ASCII delimiters with a regex.
_ALPHANUMERIC_TRANSLATION = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"

# A statistic maps a block's features and labels to a vector; an aggregator sums it over all blocks.
_BlockStatistic = Callable[[SparseRows, np.ndarray], np.ndarray]
_Aggregator = Callable[[_BlockStatistic], np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of sorted word hashes (`words`) and the ordinal regression fitted on it."""

    words: np.ndarray
    regression: OrdinalModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load the model that `save` wrote to `path`."""
        arrays = load_arrays(spark, path, "toxicity")
        return cls(
            arrays["words"], OrdinalModel(arrays["weights"], arrays["thresholds"])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory at `path`."""
        save_arrays(spark, path, "toxicity", words=self.words, **vars(self.regression))

    def grade(self, docs: DataFrame) -> DataFrame:
        """Add `severity` (expected grade), `grade` (median grade), `p_toxic` and `toxic`.

        `p_toxic` is the probability of a grade above 0, and `toxic` is true if the median grade is
        above 0. Null or empty text gets the lowest severity that the model can predict.
        """
        exceedance_probs = map_texts(self._reach, "array<double>", _valid_utf8_bytes())
        return docs.withColumns(
            {
                "toxic": exceedance_probs[0] > 0.5,
                "severity": F.aggregate(
                    exceedance_probs, F.lit(0.0), lambda acc, prob: acc + prob
                ),
                "grade": F.size(F.filter(exceedance_probs, lambda prob: prob > 0.5)),
                "p_toxic": exceedance_probs[0],
            }
        )

    def _reach(self, texts: list[bytes]) -> pa.Array:
        probs = self.regression.reach_probabilities(
            _build_features(_hash_distinct_words(texts), self.words)
        )
        return to_list_array(probs.ravel(), [probs.shape[1]] * len(texts))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    split_top_grade: bool = False,
    docs_per_grade: int = DOCS_PER_GRADE,
) -> ToxicityModel:
    """Fit a model from `labels`, which map `doc_id` to `grade`: 0 for clean, then 1, 2 and so on.

    Identical texts are deduplicated, keeping the highest label among their ids. At most
    `docs_per_grade` distinct texts per grade are sampled by hash, then reweighted to the original
    class proportions. Labels with a null id or grade are ignored. If no text has a grade above 0,
    the model predicts clean for everything.

    Labels are often just binary flags. `split_top_grade` adds a higher grade for the top-grade
    documents that contain more distinct offensive words than the median for that grade.
    """
    valid_labels = labels.select(
        doc_id(), F.col(grade).cast("int").alias("label")
    ).dropna()
    with scratch(docs.sparkSession):
        doc_labels = settle(
            valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
        )
        if not all(0 <= label < MAX_LABELS for label in count_by_label(doc_labels)):
            raise InputError(f"grades must lie between 0 and {MAX_LABELS - 1}")
        texts = settle(_deduplicate_labelled_texts(docs, doc_labels))
        counts = count_by_label(texts)
        if not any(counts):
            return _build_always_clean_model()
        sample = settle(
            sample_per_label(texts, counts, docs_per_grade, F.col("digest"))
        )
        sample_counts = count_by_label(sample)
        if not any(sample_counts):
            return _build_always_clean_model()
        class_weights = np.zeros(max(sample_counts) + 1)
        for label, n in sample_counts.items():
            class_weights[label] = (
                counts[label] / n * sum(sample_counts.values()) / sum(counts.values())
            )

        examples = settle(_build_examples(docs, sample))
        words, doc_freqs = _select_informative_words(examples)
        regression = _fit_ordinal_regression(
            examples, words, doc_freqs, class_weights, split_top_grade
        )
    has_weight = regression.weights > 0
    return ToxicityModel(
        words[has_weight],
        OrdinalModel(regression.weights[has_weight], regression.thresholds),
    )


def _fit_ordinal_regression(
    examples: DataFrame,
    words: np.ndarray,
    doc_freqs: np.ndarray,
    class_weights: np.ndarray,
    split_top_grade: bool,
) -> OrdinalModel:
    """Fit one weight per word in `words`, weighting `examples` by `class_weights`.

    The L1 penalty keeps most weights at zero, so the optimizer runs on an active set of words.
    Words are added until the full gradient shows that no inactive word would get a nonzero weight.
    A word whose weight stays at zero is pruned from the set, but only once, to ensure termination.
    """

    def make_aggregator(word_mask: np.ndarray) -> _Aggregator:
        factory = (
            _make_driver_aggregator
            if doc_freqs[word_mask].sum() <= MAX_COLLECTED_ONES
            else _make_distributed_aggregator
        )
        return factory(_build_feature_matrix(examples, words[word_mask]))

    top_label = len(class_weights) - 1
    aggregate_all = make_aggregator(np.ones(len(words), bool))
    is_active = np.zeros(len(words), bool)

    def fit(top_grade: int, is_offensive: np.ndarray, median: float) -> OrdinalModel:
        """Fit with top-label texts moved up a grade if they have over `median` offensive words."""

        def compute_gradient(
            aggregate: _Aggregator, offensive_mask: np.ndarray, model: OrdinalModel
        ) -> np.ndarray:
            def compute_block_gradient(
                features: SparseRows, labels: np.ndarray
            ) -> np.ndarray:
                grades = labels + (
                    (labels == top_label) & (features.dot(offensive_mask) > median)
                )
                return model.slopes(features, grades, class_weights[labels])

            return aggregate(compute_block_gradient)

        was_pruned = np.zeros(len(words), bool)
        while True:
            gradient_fn = partial(
                compute_gradient, make_aggregator(is_active), is_offensive[is_active]
            )
            active_model = OrdinalModel.descend(
                gradient_fn, is_active.sum(), top_grade, L1_PENALTY
            )
            model = OrdinalModel(np.zeros(len(words)), active_model.thresholds)
            model.weights[is_active] = active_model.weights
            neg_gradient = -compute_gradient(aggregate_all, is_offensive, model)[
                : len(words)
            ]
            candidates = np.flatnonzero(~is_active & (neg_gradient > L1_PENALTY))
            if not len(candidates):
                return model
            ranked = candidates[
                np.argsort(
                    -neg_gradient[candidates] / np.sqrt(doc_freqs[candidates]),
                    kind="stable",
                )
            ]
            to_prune = is_active & (model.weights == 0) & ~was_pruned & ~is_offensive
            is_active[to_prune], was_pruned[to_prune] = False, True
            is_active[ranked[: max(is_active.sum(), _MIN_NEW_WORDS)]] = True

    regression = fit(top_label, np.zeros(len(words), bool), 0)
    if not split_top_grade:
        return regression
    is_offensive = regression.weights > regression.thresholds[0] / 2
    n_bins = is_offensive.sum() + 1
    histogram = aggregate_all(
        lambda features, labels: np.bincount(
            features.dot(is_offensive).astype(int), labels == top_label, n_bins
        )
    )
    n_offensive = np.arange(n_bins).repeat(histogram.astype(int))
    median = np.median(n_offensive)
    if n_offensive.max() == median:
        return regression
    return fit(top_label + 1, is_offensive, median)


def _build_always_clean_model() -> ToxicityModel:
    return ToxicityModel(
        np.empty(0, np.int64), OrdinalModel(np.empty(0), np.array([np.inf]))
    )


def _valid_utf8_bytes() -> Column:
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).cast(
        "binary"
    )


def _hash_distinct_words(texts: list[bytes]) -> pa.Array:
    """Return the hashes of the distinct lower-cased words in each text."""
    lower_cased = pc.utf8_lower(pa.array(texts, pa.string()))
    normalized = pc.replace_substring_regex(lower_cased, _NON_ASCII_SYMBOL_PATTERN, " ")
    hashes, n_words = hash_words(
        normalized.cast(pa.binary()).to_pylist(), _ALPHANUMERIC_TRANSLATION
    )
    sorted_hashes = map(
        np.sort, np.split(hashes.view(np.int64), lengths_to_offsets(n_words)[1:-1])
    )
    word_sets = [
        text_hashes[find_run_bounds(text_hashes)[:-1]] for text_hashes in sorted_hashes
    ]
    return to_list_array(
        np.concatenate(word_sets), [len(word_set) for word_set in word_sets]
    )


def _build_features(word_sets: pa.Array, words: np.ndarray) -> SparseRows:
    columns = pc.index_in(word_sets.flatten(), pa.array(words))
    rows = word_sets.value_parent_indices().filter(columns.is_valid())
    return SparseRows(len(word_sets), rows.to_numpy(), columns.drop_null().to_numpy())


def _deduplicate_labelled_texts(docs: DataFrame, doc_labels: DataFrame) -> DataFrame:
    """Return one row per labelled text: its `digest`, highest `label` and smallest `doc_id`."""
    digests = docs.select(doc_id(), text_digest().alias("digest"))
    return (
        lookup_join(digests, broadcast_if_small(doc_labels), "doc_id")
        .groupBy("digest")
        .agg(F.max("label").alias("label"), F.min("doc_id").alias("doc_id"))
    )


def _build_examples(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the `digest`, `label` and `words` of each sampled text."""
    matched = lookup_join(
        docs.select(doc_id(), "text"), broadcast_if_small(sample), "doc_id"
    )
    matched = matched.where(text_digest() == F.col("digest"))
    words = map_texts(_hash_distinct_words, "array<long>", _valid_utf8_bytes()).alias(
        "words"
    )
    return top_n_per_group(
        matched.select("digest", "label", words), ["digest"], [F.col("label")], 1
    )


def _select_informative_words(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate feature words and their document frequencies.

    A word qualifies if it occurs in multiple texts whose mean grade is above the overall mean.
    """
    mean_grade = examples.agg(F.avg("label")).first()[0] or 0.0
    vocabulary = (
        examples.select("label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.avg("label").alias("grade"), F.count("*").alias("n_docs"))
        .where((F.col("grade") > mean_grade) & (F.col("n_docs") > 1))
        .drop("grade")
        .toArrow()
        .sort_by("word")
    )
    return vocabulary["word"].to_numpy(), vocabulary["n_docs"].to_numpy()


def _build_feature_matrix(examples: DataFrame, words: np.ndarray) -> DataFrame:
    """Return each example's `digest`, `label` and `columns` (its words' indices in `words`)."""

    def to_feature_indices(word_sets: pa.Array) -> pa.Array:
        features = _build_features(word_sets, words)
        return to_list_array(
            features.columns, np.bincount(features.rows, minlength=features.n_rows)
        )

    columns = F.arrow_udf(to_feature_indices, "array<int>")("words").alias("columns")
    return examples.select("digest", "label", columns)


def _iter_blocks(batch: pa.RecordBatch) -> Iterator[tuple[SparseRows, np.ndarray]]:
    sizes = batch["columns"].value_lengths().to_numpy() + 1
    for block in chunk_by_size(sizes, _ONES_PER_BLOCK):
        index_lists = batch["columns"][block]
        nonzero_coords = (
            index_lists.value_parent_indices().to_numpy(),
            index_lists.flatten().to_numpy(),
        )
        yield SparseRows(len(index_lists), *nonzero_coords), batch["label"][
            block
        ].to_numpy()


def _make_driver_aggregator(matrix: DataFrame) -> _Aggregator:
    """Collect `matrix` once and aggregate on the driver, avoiding a Spark job per iteration."""
    batches = matrix.toArrow().sort_by("digest").to_batches()
    blocks = [block for batch in batches for block in _iter_blocks(batch)]
    return lambda statistic: sum(statistic(*block) for block in blocks)


def _make_distributed_aggregator(matrix: DataFrame) -> _Aggregator:
    """Keep `matrix` on shared storage and aggregate on the cluster, collecting only the sums."""
    materialized = settle(matrix.drop("digest"))

    def aggregate(statistic: _BlockStatistic) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_stats = (
                statistic(*block) for batch in batches for block in _iter_blocks(batch)
            )
            if (first := next(block_stats, None)) is not None:
                yield pa.record_batch(
                    {"place": np.arange(len(first)), "part": sum(block_stats, first)}
                )

        partial_sums = materialized.mapInArrow(sum_partition, "place long, part double")
        sums = partial_sums.groupBy("place").agg(F.sum("part").alias("total"))
        return sums.toArrow().sort_by("place")["total"].to_numpy()

    return aggregate
