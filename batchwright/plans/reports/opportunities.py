"""Revenue opportunity reports. An opportunity is a live case paired with one of its approvals.

Approvals are pre-aggregated by case key before the join, so the pairs are never materialized.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchwright.functions.nulls import total
from batchwright.functions.text import named_years
from batchwright.functions.times import utc_month
from batchwright.operators.cases import (
    aggregate_approvals,
    get_live_cases,
    get_planned_cases,
)
from batchwright.operators.countries import assign_manager
from batchwright.operators.joins import lookup_join
from batchwright.operators.ordered import top_n_per_group
from batchwright.operators.tags import build_profiles
from batchwright.sources.tables import Source, open_tables
from batchwright.vocabulary import CASE


def opportunity_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up a launch's opportunities to region, country and grand total levels."""
    tables = open_tables(spark, source)
    sum_columns = {
        "n_opportunities": "n_approvals",
        "actionable_machines": "machines",
        "total_machines": "total_machines",
    }
    level = (
        F.when(F.grouping("country") == 1, "total")
        .when(F.grouping("region") == 1, "country")
        .otherwise("region")
    )
    rolled_up = (
        lookup_join(
            get_planned_cases(tables, "region"),
            aggregate_approvals(tables.approvals),
            "case_id",
        )
        .rollup("country", "region")
        .agg(
            level.alias("level"),
            F.count_distinct("entity_id").alias("n_entities"),
            *[F.sum(column).alias(name) for name, column in sum_columns.items()],
        )
    )
    # A rollup of empty input has no grand total row, but the report must always include one.
    grand_total = spark.range(1).select(F.lit("total").alias("level"))
    metric_columns = [
        "n_opportunities",
        "n_entities",
        "actionable_machines",
        "total_machines",
    ]
    return (
        rolled_up.unionByName(grand_total, allowMissingColumns=True)
        .groupBy("level", "country", "region")
        .agg(*[total(name).alias(name) for name in metric_columns])
    )


def manager_monthly_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate approved work by month, country and account manager, including unassigned work."""
    tables = open_tables(spark, source)
    approvals = tables.approvals.withColumn(
        "month_start", utc_month(F.col("received_at"))
    )
    case_counts = (
        get_live_cases(tables)
        .join(build_profiles(tables, CASE, "country"), "id", "left")
        .groupBy("case_id", "country")
        .agg(F.count("*").alias("n_cases"))
    )
    n_cases = F.col("n_cases")
    cumulative_window = Window.partitionBy("country").orderBy("month_start")
    monthly_totals = (
        case_counts.join(aggregate_approvals(approvals, "month_start"), "case_id")
        .groupBy("country", "month_start")
        .agg(
            F.sum(n_cases * F.col("n_approvals")).alias("n_opportunities"),
            F.sum(n_cases).alias("n_cases"),
            total(n_cases * F.col("machines")).alias("machines"),
        )
        .withColumn("machines_to_date", F.sum("machines").over(cumulative_window))
    )
    return assign_manager(monthly_totals, tables.countries).select(
        "country",
        "month_start",
        "manager_name",
        "manager_email",
        "n_opportunities",
        "n_cases",
        "machines",
        "machines_to_date",
    )


def top_entities_by_country(
    spark: SparkSession, source: Source, *, size: int = 20
) -> DataFrame:
    """Rank the top `size` companies by approved machines in each planned country."""
    tables = open_tables(spark, source)
    cases_with_entity = get_planned_cases(tables).where(F.col("entity_id").isNotNull())
    entity_totals = (
        lookup_join(cases_with_entity, aggregate_approvals(tables.approvals), "case_id")
        .groupBy("country", "entity_id")
        .agg(total("machines").alias("machines"), F.count("*").alias("n_cases"))
    )
    ranked = top_n_per_group(
        entity_totals, ["country"], [F.desc("machines"), F.asc("entity_id")], size
    )
    return ranked.select("country", "place", "entity_id", "machines", "n_cases")


def approved_years_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate opportunities by planned country and year parsed from the approval's free text.

    An opportunity counts in full under each year it mentions, or under null if it mentions none.
    """
    tables = open_tables(spark, source)
    years = F.explode_outer(named_years(F.col("machines_approved_for_engagement")))
    approvals_by_year = aggregate_approvals(
        tables.approvals.withColumn("approved_year", years), "approved_year"
    )
    n_cases = F.col("count")
    return (
        get_planned_cases(tables)
        .groupBy("case_id", "country")
        .count()
        .join(approvals_by_year, "case_id")
        .groupBy("country", "approved_year")
        .agg(
            F.sum(n_cases * F.col("n_approvals")).alias("n_opportunities"),
            total(n_cases * F.col("machines")).alias("machines"),
        )
    )
