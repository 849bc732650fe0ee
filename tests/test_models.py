"""Tests for the ML jobs, with predictions evaluated on held-out data."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchwright import Tables
from batchwright.operators import partitions
from batchwright.plans.models.classifiers import (
    COUNTRY_CUTOFF,
    approval_propensity,
    entity_country_inference,
)
from batchwright.plans.models.quantities import (
    TRAINING_CUTOFF,
    approved_quantity_estimate,
)
from batchwright.plans.models.segments import entity_segments
from batchwright.plans.models.suggestions import tag_suggestions
from batchwright.plans.models.tag_sets import frequent_tag_sets
from batchwright.plans.plain_sql import with_shared_ctes
from tests.small_crm import CREATED_AT, RECEIVED_AT, link
from tests.support import at, rows, run_sql, get_partition_sizes

LATER_TIMESTAMP = at("2024-12-01")


@pytest.fixture(scope="module")
def sample(spark, data_root) -> Tables:
    return Tables(spark, str(data_root / "sf0.01"))


def test_propensity_meets_auc_and_calibration_thresholds_on_holdout(spark, sample):
    scored = approval_propensity(spark, sample).toPandas()
    positives, negatives = (
        scored.score[scored.approved == label].to_numpy() for label in (True, False)
    )
    assert len(scored) >= 1000
    assert scored.score.between(0, 1).all()
    assert (positives[:, None] > negatives).mean() >= 0.75
    assert scored.score.mean() == pytest.approx(scored.approved.mean(), abs=0.08)


def test_propensity_ignores_post_approval_tags(spark, crm, folder_of):
    crm["tags"] += [(40, "Client Approved", 5), (41, "Batch 6", None), (42, "Pilot", 2)]
    crm["cases"] = [
        (n, f"{n}#1", 1, None, CREATED_AT if n < 20 else LATER_TIMESTAMP)
        for n in range(30)
    ]
    crm["approvals"] = [(f"{n}#1", None, 1, 1, RECEIVED_AT) for n in range(0, 30, 2)]
    crm["model_tags"] = [
        link("Case", n, tag) for n in range(0, 30, 2) for tag in (40, 41, 42)
    ]
    scores = rows(approval_propensity(spark, folder_of(crm)), "score")
    assert scores == [(pytest.approx(0.5, abs=0.01),)] * 10


def test_country_inference_is_accurate_without_label_leakage(spark, sample):
    inferred = entity_country_inference(spark, sample).toPandas().set_index("entity_id")
    labeled = inferred.dropna(subset="tagged_country")
    assert len(labeled) >= 500
    assert (labeled.tagged_country == labeled.predicted_country).mean() >= 0.78
    assert inferred.confidence.between(0, 1).all()

    holdout_entities = sample.entities.where(F.col("created_at") >= COUNTRY_CUTOFF)
    country_tags = sample.tags.where("tag_category_id = 1")
    is_holdout = F.col("model_id").isin([n for n, in rows(holdout_entities, "id")])
    is_country = F.col("tag_id").isin([n for n, in rows(country_tags, "id")])
    masked_tables = sample.replacing(
        model_tags=sample.model_tags.where(~(is_holdout & is_country))
    )
    masked_inferred = (
        entity_country_inference(spark, masked_tables).toPandas().set_index("entity_id")
    )
    assert (masked_inferred.confidence - inferred.confidence).abs().max() < 0.01


@pytest.mark.parametrize(
    ("created_at", "expected"), [(None, (None, None)), (CREATED_AT, ("Japan", 1))]
)
def test_country_inference_with_zero_or_one_training_class(
    spark, crm, folder_of, created_at, expected
):
    crm["entities"] = [(1, None, created_at), (3, None, LATER_TIMESTAMP)]
    inferred = entity_country_inference(spark, folder_of(crm))
    assert set(rows(inferred, "predicted_country", "confidence")) == {expected}


def test_quantity_estimates_beat_global_ratio_baseline(spark, sample):
    def filter_valid(pdf):
        return pdf[pdf.approved_machines_quantity.between(1, pdf.all_time_machines)]

    train = filter_valid(
        sample.approvals.where(F.col("received_at") < TRAINING_CUTOFF).toPandas()
    )
    global_ratio = (
        train.approved_machines_quantity.sum() / train.all_time_machines.sum()
    )
    estimated = approved_quantity_estimate(spark, sample).toPandas()
    expected_count_sql = """
        SELECT count(*) FROM approvals WHERE all_time_machines >= 1
        AND (received_at >= '2024-07-01 00:00:00+00' OR approved_machines_quantity IS NULL)
    """
    assert [(len(estimated),)] == rows(run_sql(sample.folder, expected_count_sql))
    assert estimated.estimate.between(1, estimated.all_time_machines).all()
    holdout = filter_valid(estimated)
    y_true = holdout.approved_machines_quantity
    baseline_mae = (global_ratio * holdout.all_time_machines - y_true).abs().mean()
    assert (holdout.estimate - y_true).abs().mean() <= 0.8 * baseline_mae


def test_segments_have_low_within_cluster_variance(spark, sample):
    entities = entity_segments(spark, sample).toPandas()
    feature_cols = ["n_cases", "n_contacts", "approved_machines"]
    log_features = np.log1p(entities[feature_cols])
    standardized = (log_features - log_features.mean()) / log_features.std()
    residuals = standardized - standardized.groupby(entities.segment).transform("mean")
    assert set(entities.segment) == set(range(6))
    assert (entities.groupby(feature_cols).segment.nunique() == 1).all()
    assert (residuals**2).to_numpy().sum() <= 0.35 * (standardized**2).to_numpy().sum()


def test_segmentation_with_fewer_distinct_points_than_clusters(spark, crm, folder_of):
    crm["approvals"].append(("100#1", None, -2, 1, RECEIVED_AT))
    segments = entity_segments(spark, folder_of({**crm, "contacts": []}))
    assert rows(segments.drop("segment")) == [
        (1, 2, 0, 4),
        (2, 0, 0, 0),
        (3, 1, 0, 6),
        (4, 0, 0, 0),
        (5, 1, 0, 0),
        (6, 0, 0, 0),
    ]
    assert len(set(rows(segments, "segment"))) == 4


def test_tag_set_with_exactly_one_percent_support_is_frequent(spark, crm, folder_of):
    crm["cases"] = [(n, f"{n}#1") for n in range(700)]
    case_counts = {1: 700, 2: 7, 3: 6}
    crm["model_tags"] = [
        link("Case", n, tag) for tag, k in case_counts.items() for n in range(k)
    ]
    assert rows(frequent_tag_sets(spark, folder_of(crm))) == [("1,2", 2, 7, 0.01)]


def test_suggestions_beat_popularity_baseline_on_holdout_tags(spark, sample):
    is_holdout = F.pmod(F.xxhash64("model_id", "tag_id"), F.lit(7)) == 0
    train_links = sample.model_tags.where(~is_holdout)
    suggestions_df = tag_suggestions(spark, sample.replacing(model_tags=train_links))
    suggestions = rows(
        suggestions_df.where("model_type = 'Entity'"), "model_id", "kind", "tag_id"
    )

    entity_tags_sql = with_shared_ctes(
        "SELECT model_id, tag_id FROM active WHERE model_type = 'Entity'"
    )
    train_pairs = set(
        rows(run_sql(sample.folder, entity_tags_sql, model_tags=train_links.toArrow()))
    )
    holdout_pairs = set(rows(run_sql(sample.folder, entity_tags_sql))) - train_pairs
    predictions = {(entity, tag) for entity, _, tag in suggestions}
    assert not predictions & train_pairs

    kind_by_tag = {tag: kind for _, kind, tag in suggestions}
    tags_by_popularity = [
        tag for tag, _ in Counter(tag for _, tag in train_pairs).most_common()
    ]
    baseline_predictions = set()
    for (entity, kind), count in Counter(row[:2] for row in suggestions).items():
        candidates = [
            t
            for t in tags_by_popularity
            if kind_by_tag.get(t) == kind and (entity, t) not in train_pairs
        ]
        baseline_predictions |= {(entity, tag) for tag in candidates[:count]}
    assert (
        len(predictions & holdout_pairs)
        >= 1.5 * len(baseline_predictions & holdout_pairs)
        > 0
    )


def test_suggestions_follow_cooccurrence_and_ignore_unused_tags(spark, folder_of):
    tags = [
        (1, "Japan", 1),
        (2, "Kanto", 3),
        (3, "Kansai", 3),
        (4, "GOV", 5),
        (5, "Studio", 5),
    ]
    tags_by_entity = {n: [1, 2, 4, 5] for n in range(40)} | {
        40: [1, 4],
        41: [1, 3, 4],
        42: [1, 2, 5],
    }
    source = {
        "tags": tags,
        "entities": [(n,) for n in tags_by_entity],
        "model_tags": [
            link("Entity", n, tag) for n, ids in tags_by_entity.items() for tag in ids
        ],
    }
    suggestions_df = tag_suggestions(spark, folder_of(source))
    expected = [(40, "Kanto"), (40, "Studio"), (41, "Studio")]
    assert rows(suggestions_df, "model_id", "tag_name") == expected

    source["tags"] = tags + [(-n, f"Unused {n}", 5) for n in range(2000)]
    assert rows(tag_suggestions(spark, folder_of(source))) == rows(suggestions_df)


def test_suggests_cooccurring_tag_with_thousands_of_tags_in_use(spark, folder_of):
    even_ids = range(0, 3000, 2)
    entity_tags = [pair for n in even_ids for pair in [(n, n), (n, n + 1), (n + 1, n)]]
    source = {
        "tags": [(n, f"Tag {n}", 5) for n in range(3000)],
        "entities": [(n,) for n in range(3000)],
        "model_tags": [link("Entity", entity, tag) for entity, tag in entity_tags],
    }
    suggestions_df = tag_suggestions(spark, folder_of(source))
    assert rows(suggestions_df, "model_id", "tag_id") == [
        (n + 1, n + 1) for n in even_ids
    ]


def test_suggestion_ranking_matches_brute_force_with_small_partitions(
    spark, folder_of, monkeypatch
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 500)
    rng = random.Random(0)
    region_tags = set(range(3))
    descriptive_tags = set(range(3, 16))
    tags_by_entity = {
        n: set(rng.sample(range(16), rng.randint(1, 9))) for n in range(600)
    }
    source = {
        "tags": [
            (tag, f"Tag {tag}", 3 if tag in region_tags else 5) for tag in range(16)
        ],
        "entities": [(n,) for n in tags_by_entity],
        "model_tags": [
            link("Entity", n, tag) for n, tags in tags_by_entity.items() for tag in tags
        ],
    }
    pair_counts = Counter(
        (a, b) for tags in tags_by_entity.values() for a in tags for b in tags
    )

    def rank_candidates(
        antecedents: set[int], candidates: set[int], limit: int
    ) -> list[tuple]:
        scores = {
            t: max(pair_counts[a, t] / (pair_counts[a, a] + 20) for a in antecedents)
            for t in candidates
        }
        ranked = sorted(candidates - antecedents, key=lambda tag: (-scores[tag], tag))
        return [(rank, tag, scores[tag]) for rank, tag in enumerate(ranked[:limit], 1)]

    expected = [
        (n, *row)
        for n, tags in tags_by_entity.items()
        for row in rank_candidates(tags, descriptive_tags, 3)
        + rank_candidates(tags, region_tags, 0 if tags & region_tags else 1)
    ]
    suggestions_df = tag_suggestions(spark, folder_of(source))
    assert rows(suggestions_df, "model_id", "place", "tag_id", "score") == sorted(
        expected
    )
    assert max(get_partition_sizes(suggestions_df)) < 200
