"""Tests for export invariants that hold for any input data."""

import pytest
from pyspark.sql import functions as F

from batchwright import Tables
from batchwright.operators.batches import plan_next_batches
from batchwright.operators.cases import case_records
from batchwright.operators.contacts import contact_records
from batchwright.operators.tagging import with_added_tags
from batchwright.plans.audits.approvals import approval_outcomes
from batchwright.plans.audits.exports import contact_funnel
from batchwright.plans.upkeep.profiles import tag_profile
from batchwright.sources.schemas import SCHEMAS
from tests.support import assert_tables_equal, rows


@pytest.fixture(scope="module")
def tables(spark, awkward_dir) -> Tables:
    return Tables(spark, awkward_dir)


@pytest.fixture(scope="module")
def plan(tables):
    return plan_next_batches(tables)


def test_results_are_invariant_to_partitioning_and_soft_deleted_links(tables, plan):
    deleted_link_cols = {
        "model_id": F.col("model_id") + 1,
        "deleted_at": F.col("synced_at"),
    }
    links = tables.model_tags.union(tables.model_tags.withColumns(deleted_link_cols))
    noisy_tables = tables.replacing(model_tags=links)
    repartitioned = tables.replacing(
        **{name: noisy_tables[name].repartition(3) for name in SCHEMAS}
    )
    assert_tables_equal(plan_next_batches(repartitioned), plan)
    assert_tables_equal(case_records(repartitioned, plan), case_records(tables, plan))
    assert_tables_equal(
        contact_records(repartitioned, plan), contact_records(tables, plan)
    )


def test_contacts_with_batch_tag_are_not_exported_again(tables, plan):
    new_tags = contact_records(tables, plan).selectExpr(
        "'Contact' model_type",
        "contact_id model_id",
        "'Batch 77' name",
        "2 tag_category_id",
    )
    assert not new_tags.isEmpty()
    assert contact_records(with_added_tags(tables, new_tags), plan).isEmpty()


def test_audit_counts_reconcile_with_exports(spark, tables, plan):
    audit_total = approval_outcomes(spark, tables).agg(F.sum("n_export_rows"))
    assert rows(audit_total) == [(case_records(tables, plan).count(),)]
    funnel = contact_funnel(spark, tables).where("planned AND n_unbatched > 0")
    export_counts = contact_records(tables, plan).groupBy("country").count()
    assert rows(funnel, "country", "n_unbatched") == rows(export_counts)


def test_tag_profile_is_unchanged_by_large_tag_catalog(spark, tables):
    unused_tags = spark.range(1000, 4000).selectExpr(
        "id", "string(id)", "4", "timestamp(NULL)"
    )
    enlarged_tables = tables.replacing(tags=tables.tags.union(unused_tags))
    assert_tables_equal(tag_profile(spark, enlarged_tables), tag_profile(spark, tables))
