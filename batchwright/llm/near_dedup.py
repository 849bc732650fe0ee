"""Cluster near-duplicate documents using tensored MinHash LSH and exact pair verification.

Identical texts collapse into one graph node, and two nodes are candidates if they share a bucket
in any hash table. A bucket's pairs are never fully materialized. The first pass verifies only a
few of each node's most promising pairs, which resolves large clusters of near duplicates in linear
time. The second pass verifies every candidate pair that still spans two components and that the
sketches cannot prune. The connected components are the same as if every pair in every bucket had
been verified.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.llm.candidates import MEMBERS_PER_BLOCK, open_pairs, promising_pairs
from batchwright.llm.components import find_link_components
from batchwright.llm.corpus import doc_id, select_kept_rows, text_bytes, text_digest
from batchwright.llm.minhash import MinHash
from batchwright.llm.scratch import scratch, settle
from batchwright.operators.joins import broadcast_if_small, lookup_join
from batchwright.operators.ordered import top_n_per_group


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept`, `digest` and `leads` for every row.

    `component_id` is the smallest id in the row's connected component, and is null only if all its
    ids are null. `kept` is true if that is the row's own id. Rows that share an id may have
    different texts, so `leads` marks each component's representative text, identified by its
    `digest`. A row whose text is null or has no words forms a singleton component.
    """
    signature = minhash.profile(text_bytes())
    with scratch(docs.sparkSession) as checkpoint_result:
        signatures = settle(
            docs.select(
                doc_id(), text_digest().alias("digest"), signature.alias("profile")
            )
            .select("doc_id", "digest", "profile.*")
            .withColumn("node", F.monotonically_increasing_id())
        )
        id_order = [F.asc_nulls_last("doc_id"), F.col("node")]
        nodes = settle(
            top_n_per_group(signatures.where("n_shingles > 0"), ["digest"], id_order, 1)
        )
        components = _find_components(docs, nodes, minhash, block_size)

        members = nodes.join(components, "node", "left").select(
            "doc_id", "digest", F.coalesce("component", "node").alias("component")
        )
        sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "digest")
        representatives = members.groupBy("component").agg(
            F.min(sort_key).alias("leader")
        )
        assignments = lookup_join(members, representatives, "component").select(
            "digest", "leader"
        )

        representative = F.coalesce("leader", sort_key)
        is_kept = F.col("doc_id").eqNullSafe(representative["doc_id"])
        return checkpoint_result(
            lookup_join(signatures, assignments, "digest", "left").select(
                "doc_id",
                "n_shingles",
                representative["doc_id"].alias("component_id"),
                is_kept.alias("kept"),
                "digest",
                (is_kept & (F.col("digest") == representative["digest"])).alias(
                    "leads"
                ),
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate `docs`, keeping one unchanged row per `find_near_duplicates` component."""
    return select_kept_rows(docs, find_near_duplicates(docs, minhash).where("leads"))


def _find_components(
    docs: DataFrame, nodes: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return `node` and `component` for each node that shares a bucket with another node."""
    candidate_nodes = settle(
        nodes.join(_find_colliding_bands(nodes, minhash.n_halves), "node")
    )
    texts = settle(_get_node_texts(docs, candidate_nodes))

    labelled = candidate_nodes.withColumn("component", F.col("node"))
    for generate_pairs in (promising_pairs, open_pairs):
        pairs = settle(generate_pairs(labelled, minhash, block_size))
        merged = find_link_components(
            _verify_candidate_pairs(pairs, texts, minhash)
        ).toDF("component", "merged")
        labelled = settle(
            lookup_join(labelled, broadcast_if_small(merged), "component", "left")
            .withColumn("component", F.coalesce("merged", "component"))
            .drop("merged")
        )
    return labelled.select("node", "component")


def _find_colliding_bands(nodes: DataFrame, n_halves: int) -> DataFrame:
    """Return each `node` with a colliding LSH key, and those keys' left-half indices in `bands`.

    A key can only collide if both its halves do, so only colliding halves are paired up.
    """
    halves = nodes.select("node", F.posexplode("halves").alias("band", "half"))
    is_left = F.col("band") < n_halves
    keys = (
        _filter_repeated_values(halves, "half")
        .groupBy("node")
        .agg(
            F.collect_list(F.when(is_left, F.struct("band", "half"))).alias("lefts"),
            F.collect_list(F.when(~is_left, F.col("half"))).alias("rights"),
        )
        .transform(settle)
        .select("node", "rights", F.inline("lefts"))
        .select("node", "band", "half", F.explode("rights").alias("right"))
        .select("node", "band", F.xxhash64("half", "right").alias("key"))
    )
    bands = F.sort_array(F.collect_set("band")).alias("bands")
    return _filter_repeated_values(keys, "key").groupBy("node").agg(bands)


def _filter_repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Return the rows of `df` whose value in `column` occurs more than once."""
    repeated = df.groupBy(column).count().where("count > 1").select(column)
    return lookup_join(df, repeated, column)


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    texts = docs.select(text_digest().alias("digest"), text_bytes().alias("text"))
    node_digests = broadcast_if_small(nodes.select("node", "digest"))
    matched = lookup_join(texts, node_digests, "digest")
    return top_n_per_group(matched, ["node"], [F.col("digest")], 1).select(
        "node", "text"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return a component edge (`node`, `other`) for each pair that passes the exact Jaccard check."""
    other_texts = texts.toDF("other", "other_text")
    pairs_with_texts = lookup_join(
        lookup_join(pairs, texts, "node"), other_texts, "other"
    )
    verified = pairs_with_texts.where(minhash.links(F.col("text"), F.col("other_text")))
    return settle(verified.select("component", "other_component").toDF("node", "other"))
