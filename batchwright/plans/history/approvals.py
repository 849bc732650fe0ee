"""Point-in-time case profiles at approval, and wait times from approval to launch."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchwright.functions.nulls import total
from batchwright.functions.times import (
    MAX_TIME_SENTINEL,
    MIN_TIME_SENTINEL,
    utc_week,
    whole_days_between,
)
from batchwright.operators.cases import (
    get_approval_timestamps,
    import_marks,
    get_planned_cases,
)
from batchwright.operators.joins import lookup_join
from batchwright.operators.tags import join_tag_details, feeds, filter_links_by_type
from batchwright.operators.timelines import max_as_of
from batchwright.sources.tables import Source, Tables, open_tables
from batchwright.storage.staging import pin, stage
from batchwright.vocabulary import CASE


def case_profile_at_approval(spark: SparkSession, source: Source) -> DataFrame:
    """Return each live case's country and hold flag as of each approval, with the current values.

    A tag is active at a timestamp if any link created at or before it ends after it. This is an
    as-of lookup per case and tag, which avoids joining approvals to individual links.
    """
    tables = open_tables(spark, source)
    end_micros = F.unix_micros(F.least("deleted_at", "tag_deleted_at"))
    spans = stage(
        join_tag_details(filter_links_by_type(tables.model_tags, CASE), tables.tags)
        .where(feeds("country") | feeds("investigation_on_hold"))
        .select(
            F.col("model_id").alias("id"),
            "tag_id",
            F.coalesce(F.unix_micros("created_at"), F.lit(MIN_TIME_SENTINEL)).alias(
                "at"
            ),
            F.coalesce(end_micros, F.lit(MAX_TIME_SENTINEL)).alias("value"),
        )
    )
    case_tags = spans.groupBy("id", "tag_id").agg(
        (F.max("value") == MAX_TIME_SENTINEL).alias("is_active")
    )
    approval_tags = stage(
        lookup_join(
            get_approval_timestamps(tables, tables.approvals), case_tags, "id", "left"
        )
    ).withColumn("at", F.unix_micros("received_at"))

    def max_tag_name(field: str, is_active: Column) -> Column:
        return F.max(F.when(is_active & feeds(field), F.col("tag_name")))

    active_at_approval = F.col("value") > F.col("at")
    active_now = F.col("is_active")
    return (
        join_tag_details(
            max_as_of(approval_tags, spans, ["id", "tag_id"]), tables.tags, "left"
        )
        .groupBy("id", "received_at", "case_id")
        .agg(
            max_tag_name("country", active_at_approval).alias("country_then"),
            max_tag_name("investigation_on_hold", active_at_approval)
            .isNotNull()
            .alias("on_hold_then"),
            max_tag_name("country", active_now).alias("country_now"),
            max_tag_name("investigation_on_hold", active_now)
            .isNotNull()
            .alias("on_hold_now"),
        )
    )


def approval_to_launch_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the days from case approval to import for each planned country.

    Percentiles are exact, computed from a histogram with one bucket per day of lag.
    """
    tables = open_tables(spark, source)
    lag_days = whole_days_between(F.col("approved_at"), F.col("launched_at")).alias(
        "days"
    )
    histogram = (
        _get_wait_periods(tables)
        .groupBy("country", lag_days)
        .agg(
            F.count("*").alias("n_approved"), F.count("launched_at").alias("n_launched")
        )
    )
    country_window = Window.partitionBy("country")
    cumulative = histogram.withColumns(
        {
            "launched_by_then": F.sum("n_launched").over(
                country_window.orderBy("days")
            ),
            "launched_in_all": F.sum("n_launched").over(country_window),
        }
    )

    def percentile(percent: int) -> Column:
        meets_threshold = (
            F.col("launched_by_then") * 100 >= F.col("launched_in_all") * percent
        )
        return F.min(F.when(meets_threshold, F.col("days")))

    summary = cumulative.groupBy("country").agg(
        F.sum("n_approved").alias("n_approved"),
        F.sum("n_launched").alias("n_launched"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max("days").alias("max_days"),
    )
    planned_countries = tables.countries.select("country")
    return planned_countries.join(summary, "country", "left").fillna(
        0, ["n_approved", "n_launched"]
    )


def approval_backlog_weekly(spark: SparkSession, source: Source) -> DataFrame:
    """Count approved cases awaiting launch per planned country and week, including empty weeks."""
    tables = open_tables(spark, source)

    def build_event(timestamp_column: str, n_approved: int, n_launched: int) -> Column:
        return F.struct(
            utc_week(F.col(timestamp_column)).alias("week_start"),
            F.lit(n_approved).alias("n_approved"),
            F.lit(n_launched).alias("n_launched"),
        )

    def aggregate_by_week(df: DataFrame) -> DataFrame:
        return df.groupBy("country", "week_start").agg(
            total("n_approved").alias("n_approved"),
            total("n_launched").alias("n_launched"),
        )

    events = F.inline(
        F.array(build_event("approved_at", 1, 0), build_event("launched_at", 0, 1))
    )
    active_weeks = pin(
        aggregate_by_week(_get_wait_periods(tables).select("country", events).dropna())
    )
    bounds = active_weeks.agg(F.min("week_start"), F.max("week_start")).first()
    week_starts = F.sequence(
        *[F.lit(day).cast("date") for day in bounds], F.expr("INTERVAL 7 DAYS")
    )
    all_weeks = tables.countries.select(
        "country", F.explode(week_starts).alias("week_start")
    )

    cumulative_window = Window.partitionBy("country").orderBy("week_start")
    backlog = F.sum(F.col("n_approved") - F.col("n_launched")).over(cumulative_window)
    weekly_counts = aggregate_by_week(
        active_weeks.unionByName(all_weeks, allowMissingColumns=True)
    )
    return weekly_counts.withColumn("backlog", backlog)


def _get_wait_periods(tables: Tables) -> DataFrame:
    """Return each exported case's first `approved_at` and first `launched_at` at or after it."""
    first_approvals = tables.approvals.groupBy("case_id").agg(
        F.min("received_at").alias("approved_at")
    )
    approved_cases = lookup_join(get_planned_cases(tables), first_approvals, "case_id")
    cases = stage(approved_cases.select("id", "country", "approved_at"))
    launches = (
        lookup_join(import_marks(tables.model_tags, tables.tags), cases, "id")
        .where(F.col("created_at") >= F.col("approved_at"))
        .groupBy("id")
        .agg(F.min("created_at").alias("launched_at"))
    )
    return cases.join(launches, "id", "left")
