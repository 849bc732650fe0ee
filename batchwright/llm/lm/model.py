"""Fit an n-gram model on a corpus and score documents with it.

Text is split on ASCII whitespace, with A-Z lower-cased and one end token appended per document;
null text is treated as empty. Words are identified by a 62-bit hash. The model is not pruned, so it
grows with the corpus. It is never broadcast: lookup requests are shuffled to the task that has
memory-mapped the relevant shard.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.errors import InputError
from batchwright.llm.arrays import lengths_to_offsets
from batchwright.llm.lm.blocks import (
    BLOCK_BYTES,
    BOUNDARY_ID,
    Block,
    split_blocks,
    tokenise,
)
from batchwright.llm.lm.ngrams import (
    NgramTable,
    hash_contexts,
    fit_ngrams,
    get_frequent_threshold,
)
from batchwright.llm.lm.vocabulary import Vocabulary, fit_vocabulary
from batchwright.llm.scratch import scratch, settle
from batchwright.storage.folders import (
    exists,
    get_qualified_uri,
    new_staging_folder,
    join_path,
)

_SMOOTHING_PSEUDOCOUNT = 0.1
_METADATA_NAME = "description"
_MIN_SHARDS_PER_PASS = 8
_SCORES_SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class NgramSettings:
    """The maximum n-gram order and discount, plus tuning options that do not affect scores.

    Shuffling all tokens writes more data than the corpus itself, so the shuffle is split into up to
    `max_passes` sequential passes. More passes use less disk space but take somewhat longer.
    """

    order: int = 2
    discount: float = 0.9
    block_bytes: int = BLOCK_BYTES
    shard_size: int = 1_000_000
    max_passes: int = 2

    def __post_init__(self):
        if self.order < 2 or not 0 < self.discount < 1:
            raise InputError(
                "the order must be at least 2, and the discount between 0 and 1"
            )

    def n_passes(self, n_tokens: int) -> int:
        """Return the number of passes for `n_tokens` tokens. A small corpus needs only one."""
        return max(
            1,
            min(self.max_passes, n_tokens // (_MIN_SHARDS_PER_PASS * self.shard_size)),
        )


@dataclass(frozen=True)
class NgramModel:
    """A handle to an n-gram model whose tries are stored in one folder on shared storage."""

    settings: NgramSettings
    vocabulary: Vocabulary
    orders: list[NgramTable]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        settings: NgramSettings = NgramSettings(),
    ) -> "NgramModel":
        """Fit on all rows of `docs` and write the model to a new `folder` (default: the staging area)."""
        folder = _resolve_model_folder(docs.sparkSession, folder)
        with scratch(docs.sparkSession):
            model, _ = _fit(docs, F.lit(True), folder, settings)
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load a fitted model from `folder`."""
        metadata = json.loads(
            spark.read.text(join_path(folder, _METADATA_NAME)).first().value
        )
        vocabulary = Vocabulary(
            **metadata["vocabulary"] | {"folder": get_qualified_uri(spark, folder)}
        )
        tables = [
            NgramTable(**entry | {"vocabulary": vocabulary})
            for entry in metadata["orders"]
        ]
        return cls(NgramSettings(**metadata["settings"]), vocabulary, tables)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

        `score` is the model's log10 probability of the text. `base_score` is a unigram baseline
        with add-0.1 smoothing. All out-of-vocabulary words map to a single unknown token.
        Ids are passed through, so they may be null or duplicated. Other columns are ignored.
        """
        settings = self.settings
        assign_word_ids = partial(
            self.vocabulary.number, shard_size=settings.shard_size
        )
        with scratch(docs.sparkSession) as persist_scores:
            with scratch(docs.sparkSession) as persist_blocks:
                hashed_blocks = settle(
                    tokenise(docs, F.lit(False), settings.block_bytes)
                )
                blocks = _run_in_passes(
                    hashed_blocks, assign_word_ids, settings, persist_blocks
                )
            return _run_in_passes(
                blocks, partial(_score_blocks, self), settings, persist_scores
            ).drop("learned")


def score_corpus(
    docs: DataFrame,
    learn: Column,
    folder: str | None = None,
    settings: NgramSettings = NgramSettings(),
) -> tuple[NgramModel, DataFrame]:
    """Fit on the rows where `learn` is true and score all rows, tokenising them only once.

    The `learned` output column flags the training rows. If there are none, every token has
    probability 1.
    """
    folder = _resolve_model_folder(docs.sparkSession, folder)
    with scratch(docs.sparkSession) as persist_scores:
        model, blocks = _fit(docs, learn, folder, settings)
        return model, _run_in_passes(
            blocks, partial(_score_blocks, model), settings, persist_scores
        )


def _resolve_model_folder(spark: SparkSession, folder: str | None) -> str:
    if folder is not None and exists(spark, join_path(folder, _METADATA_NAME)):
        raise InputError(f"there is a model at {folder} already")
    return folder or new_staging_folder(spark)


def _run_in_passes(
    blocks: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    settings: NgramSettings,
    persist: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Transform and persist one split of `blocks` at a time, freeing intermediate data after each."""
    n_tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    results = []
    for split_df in split_blocks(blocks, settings.n_passes(n_tokens)):
        with scratch(blocks.sparkSession):
            results.append(persist(transform(split_df)))
    return reduce(DataFrame.union, results)


def _fit(
    docs: DataFrame, learn: Column, folder: str, settings: NgramSettings
) -> tuple[NgramModel, DataFrame]:
    """Fit the model and return it along with the blocks of all `docs`, with word ids assigned."""
    spark = docs.sparkSession
    shard_size = settings.shard_size
    with scratch(spark) as persist_blocks:
        hashed_blocks = settle(tokenise(docs, learn, settings.block_bytes))
        vocabulary = fit_vocabulary(
            hashed_blocks, get_qualified_uri(spark, folder), shard_size
        )
        assign_word_ids = partial(vocabulary.number, shard_size=shard_size)
        blocks = _run_in_passes(
            hashed_blocks, assign_word_ids, settings, persist_blocks
        )

    n_passes = settings.n_passes(vocabulary.n_tokens)
    tables = []
    frequent_counts = _collect_frequent_words(
        blocks, get_frequent_threshold(vocabulary, shard_size)
    )
    for order in range(2, settings.order + 1):
        table, frequent_counts = fit_ngrams(
            blocks,
            vocabulary,
            order,
            frequent_counts,
            settings.discount,
            shard_size,
            n_passes,
        )
        tables.append(table)
    model = NgramModel(settings, vocabulary, tables)
    metadata_df = spark.range(1, numPartitions=1).select(
        F.lit(json.dumps(asdict(model)))
    )
    metadata_df.write.text(join_path(folder, _METADATA_NAME))
    return model, blocks


def _collect_frequent_words(blocks: DataFrame, threshold: int) -> dict[int, int]:
    words_df = blocks.select(F.inline(F.arrays_zip("ids", "counts")))
    frequent_words = (
        words_df.where((F.col("counts") > threshold) & (F.col("ids") != BOUNDARY_ID))
        .distinct()
        .toArrow()
    )
    hashes = hash_contexts([frequent_words["ids"].to_numpy()])
    return dict(zip(hashes.tolist(), frequent_words["counts"].to_pylist()))


def _score_blocks(model: NgramModel, blocks: DataFrame) -> DataFrame:
    total = model.vocabulary.n_tokens
    n_outcomes = model.vocabulary.n_distinct + 1
    discount = model.settings.discount
    tables = model.orders

    def score_block(row: pa.Table, responses: pa.Table) -> pa.Table:
        block = Block(row)
        codes = block.codes()
        counts = block.values("counts")
        lengths = block.values("lengths")
        base_log_probs = np.log10(
            (counts + _SMOOTHING_PSEUDOCOUNT)
            / (total + _SMOOTHING_PSEUDOCOUNT * n_outcomes)
        )
        smoothed_counts = (
            np.maximum(counts - discount, 0) + discount * (n_outcomes - 1) / n_outcomes
        )
        probabilities = (
            (smoothed_counts / total)[codes] if total else np.ones(len(codes))
        )
        for table in tables:
            probabilities = table.interpolate(block, responses, probabilities)

        doc_offsets = lengths_to_offsets(lengths)[:-1]
        return pa.table(
            {
                "doc_id": row["doc_ids"][0].values,
                "learned": block.values("learn"),
                "n_tokens": lengths,
                "n_known": np.add.reduceat(
                    (counts > 0)[codes], doc_offsets, dtype=np.int64
                ),
                "base_score": np.add.reduceat(base_log_probs[codes], doc_offsets),
                "score": np.add.reduceat(
                    np.log10(np.minimum(probabilities, 1)), doc_offsets
                ),
            }
        )

    n_tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    shard_size = model.settings.shard_size
    response_dfs = [
        settle(table.answers(blocks, n_tokens, shard_size))
        for table in reversed(tables)
    ]
    responses_by_sender = reduce(DataFrame.unionByName, response_dfs).groupBy("sender")
    return (
        blocks.groupBy("sender")
        .cogroup(responses_by_sender)
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )
