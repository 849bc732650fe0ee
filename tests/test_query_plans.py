"""Tests for the physical query plans and Spark job counts of the exports."""

import re
import uuid

import pytest

from batchwright import Tables
from batchwright.operators.batches import get_latest_entity_labels, latest_batches
from batchwright.operators.cases import case_records
from batchwright.operators.contacts import contact_records
from batchwright.plans.launch.cases import case_export
from batchwright.plans.launch.contacts import contact_export
from batchwright.settings import BATCH_ORDERS


@pytest.fixture
def plans(spark, crm, folder_of, capsys) -> dict[str, str]:
    tables = Tables(spark, folder_of(crm))
    batches = tables.countries.selectExpr("country", "country_no AS batch")
    dataframes = {
        "lookup": latest_batches(tables, tables.countries),
        "cases": case_records(tables, batches),
        "contacts": contact_records(tables, batches),
    }
    query_plans = {}
    for name, df in dataframes.items():
        df.explain("formatted")
        query_plans[name] = capsys.readouterr().out
    return query_plans


def test_no_python_udfs_or_cartesian_or_nested_loop_joins(plans):
    for plan in plans.values():
        assert not re.search(
            "Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan
        )


def test_links_are_scanned_once_per_model_type_with_predicate_pushdown(plans):
    for name, n_scans in {"lookup": 1, "cases": 1, "contacts": 2}.items():
        scans = [
            node for node in plans[name].split("\n\n") if "model_tags.parquet" in node
        ]
        assert len(scans) == n_scans
        for scan in scans:
            assert "EqualTo(model_type," in scan
            assert "IsNull(deleted_at)" in scan
            assert "created_at" not in scan


def test_link_pivot_uses_hash_aggregate_not_sort_aggregate(
    spark, crm, folder_of, plans, capsys
):
    get_latest_entity_labels(Tables(spark, folder_of(crm)), BATCH_ORDERS).explain(
        "formatted"
    )
    for plan in (plans["cases"], plans["contacts"], capsys.readouterr().out):
        assert "HashAggregate" in plan
        assert "SortAggregate" not in plan


@pytest.mark.parametrize("export, max_jobs", [(case_export, 25), (contact_export, 31)])
def test_export_spark_job_count_is_bounded(spark, data_root, export, max_jobs):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        export(spark, str(data_root / "sf0.01"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(job_group)) <= max_jobs
