"""Jobs that run each corpus operator on a folder of tables with its production settings.

The jobs return row-level results. Large operator outputs are reduced to a size and a digest, so
that two runs can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.llm.bpe import Tokenizer, encode_documents
from batchwright.llm.corpus import doc_id, is_in_fold, read_table, text_bytes
from batchwright.llm.embedding_dedup import find_similar_vectors
from batchwright.llm.exact_dedup import find_exact_duplicates
from batchwright.llm.language_id import fit_language_identifier
from batchwright.llm.lm.model import score_corpus
from batchwright.llm.minhash import MinHash
from batchwright.llm.mixing import mix_sources
from batchwright.llm.near_dedup import find_near_duplicates
from batchwright.llm.sharding import build_uniform_tree, shard_documents, assign_shard
from batchwright.llm.substring_dedup import remove_duplicate_substrings
from batchwright.llm.toxicity import fit_toxicity_model


def shard_placement(spark: SparkSession, folder: str, n_shards: int = 16) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling to `n_shards + 1`."""
    return shard_documents(
        _read_texts(spark, folder), build_uniform_tree(n_shards)
    ).select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        assign_shard(doc_id(), build_uniform_tree(n_shards + 1)).alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of four-word shingles overlap by at least 80%."""
    groups = find_near_duplicates(_read_texts(spark, folder), MinHash(shingle_words=4))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with an n-gram model trained on 90% of them."""
    model, scores = score_corpus(_read_texts(spark, folder), learn=~is_in_fold(0, 10))
    return scores.select(
        "doc_id",
        (~F.col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every text with the multilingual vocabulary in `tokenizers`."""
    encoded = tokenise_and_check(
        _read_texts(spark, folder), Tokenizer.load(folder=tokenizers)
    )
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove later occurrences of substrings of 100 bytes or more, and summarize what remains."""
    n_bytes = F.length(text_bytes()).cast("long")
    return remove_duplicate_substrings(_read_texts(spark, folder)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents with a model trained on 75% of them."""
    docs = read_table(spark, folder, "documents")
    is_held_out = is_in_fold(2, 4)
    predictions = fit_language_identifier(docs.where(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def similar_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings whose cosine similarity is at least 0.9."""
    return find_similar_vectors(read_table(spark, folder, "embeddings"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and keep the largest id."""
    return find_exact_duplicates(_read_texts(spark, folder)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("fingerprint")).alias("text_sha256"),
    )


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade all documents as clean, toxic or severely toxic, training on the flags in `labels`."""
    docs = _read_texts(spark, folder)
    labels = read_table(spark, folder, "labels")
    model = fit_toxicity_model(docs, labels, grade="toxic", split_top_grade=True)
    return model.grade(docs).drop("text")


def tokenise_and_check(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `token_ids`, `n_tokens`, and SHA-256s of the comma-joined ids and the decoded text."""
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    summary_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(joined_ids, 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return (
        encode_documents(docs, tokenizer, round_trip=True)
        .withColumns(summary_columns)
        .drop("decoded")
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
