"""Tests for sketch-based estimates and sampling against exact SQL results."""

import pytest

from batchwright import Tables
from batchwright.plans.estimates.samples import export_review_sample
from batchwright.plans.estimates.sketches import (
    approx_campaign_reach,
    approx_churning_links,
    approx_monthly_tagged_objects,
    approx_quantity_quantiles,
)
from batchwright.plans.plain_sql import with_shared_ctes
from tests.support import rows, run_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.1") if request.param == "sample" else awkward_dir


def exact(data_dir, query):
    return rows(run_sql(data_dir, with_shared_ctes(query)))


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_campaign_reach(spark, folder):
    query = """
        SELECT country, count(DISTINCT campaign_id), count(DISTINCT entity_id), count(DISTINCT id)
        FROM countries
        LEFT JOIN live_campaigns ON starts_with(lower(campaign_name), lower(country))
        LEFT JOIN members USING (campaign_id)
        LEFT JOIN contacts ON parent_entity_id = entity_id AND deleted_at IS NULL
        GROUP BY ROLLUP (country)
    """
    assert rows(approx_campaign_reach(spark, folder)) == [
        (country, n_campaigns, approx_count(n_entities), approx_count(n_contacts))
        for country, n_campaigns, n_entities, n_contacts in exact(folder, query)
    ]


def test_campaign_reach_is_zero_without_campaigns(spark, crm, folder_of):
    reach_df = approx_campaign_reach(spark, folder_of({**crm, "campaigns": []}))
    assert rows(reach_df.drop("country")) == [(0, 0, 0)] * 5


def test_monthly_tagged_objects(spark, folder):
    query = """
        WITH dated AS (
            SELECT *, date_trunc('month', make_timestamp(epoch_us(created_at)))::DATE AS month
            FROM model_tags
            WHERE model_type IN ('Entity', 'Case', 'Contact') AND created_at IS NOT NULL
        )
        SELECT model_type, month, count(*), count(DISTINCT model_id), (
            SELECT count(DISTINCT model_id) FROM dated earlier
            WHERE earlier.model_type = dated.model_type AND earlier.month <= dated.month
        ) AS to_date
        FROM dated GROUP BY model_type, month
    """
    assert rows(approx_monthly_tagged_objects(spark, folder)) == [
        (*exact_values, approx_count(monthly_count), approx_count(cumulative_count))
        for *exact_values, monthly_count, cumulative_count in exact(folder, query)
    ]


def test_quantity_quantiles(spark, folder):
    query = """
        SELECT country, list(quantity) FROM opportunities
        WHERE planned AND quantity IS NOT NULL GROUP BY ALL
    """
    values_by_country = dict(exact(folder, query))
    estimates = rows(approx_quantity_quantiles(spark, folder))
    percentiles = (25, 50, 75, 90, 99)
    assert [row[:2] for row in estimates] == [
        (name, pct) for name in values_by_country for pct in percentiles
    ]
    for country, pct, n_values, quantity in estimates:
        assert n_values == len(values_by_country[country])
        assert quantity in values_by_country[country]
        assert (
            100 * sum(value < quantity for value in values_by_country[country])
            <= (pct + 0.5) * n_values
        )
        assert (
            100 * sum(value <= quantity for value in values_by_country[country])
            >= (pct - 0.5) * n_values
        )


def test_churning_links(spark, folder):
    query = "SELECT model_type, model_id, tag_id, count(*) FROM model_tags GROUP BY ALL"
    counts = exact(folder, query)
    n_links = sum(row[-1] for row in counts)
    heavy_hitters = [row for row in counts if row[-1] >= 0.0015 * n_links]
    assert heavy_hitters
    assert rows(approx_churning_links(spark, folder)) == heavy_hitters


def test_review_sample_is_unbiased_and_independent_of_row_order(spark, folder):
    population = exact(
        folder, "SELECT id, case_id, entity_id, country FROM exported_cases"
    )
    sample = rows(export_review_sample(spark, folder))
    assert len(set(sample)) == len(sample)
    for country in {case[3] for case in population}:
        cases = [case for case in population if case[3] == country]
        sampled_cases = {row[:4] for row in sample if row[3:] == (country, len(cases))}
        assert len(sampled_cases & set(cases)) == min(50, len(cases))
        if len(cases) >= 200:
            assert 10 <= len(sampled_cases & set(cases[: len(cases) // 2])) <= 40

    tables = Tables(spark, folder)
    repartitioned_tables = tables.replacing(
        cases=tables.cases.repartition(5, "case_id")
    )
    assert rows(export_review_sample(spark, repartitioned_tables)) == sample
