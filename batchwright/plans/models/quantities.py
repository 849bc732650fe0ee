"""Opportunity size estimation for approvals with a missing quantity."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.functions.text import named_years
from batchwright.operators.joins import broadcast_if_small
from batchwright.sources.tables import Source, open_tables
from batchwright.storage.staging import pin

TRAINING_CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)

# Smoothing pseudo-count, in machines, that shrinks sparse `n_years` groups to the overall share.
_PRIOR_MACHINES = 20
_DEFAULT_APPROVED_SHARE = 0.5


def approved_quantity_estimate(
    spark: SparkSession, source: Source, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate approved machines for approvals that lack a quantity or arrived since `cutoff`.

    The client approves a share of `all_time_machines` that increases with the number of years
    listed in the approval. That share is fitted on the valid rows received before the cutoff.
    """
    approvals = open_tables(spark, source).approvals
    quantity = F.col("approved_machines_quantity")
    machines = F.col("all_time_machines")
    is_before_cutoff = F.col("received_at") < cutoff
    years = named_years(F.coalesce("machines_approved_for_engagement", F.lit("")))
    eligible_approvals = approvals.where(machines >= 1).withColumn(
        "n_years", F.size(years)
    )

    training_totals = pin(
        eligible_approvals.where(is_before_cutoff & quantity.between(1, machines))
        .groupBy("n_years")
        .agg(
            F.sum(quantity.cast("double")).alias("approved"),
            F.sum(machines.cast("double")).alias("seen"),
        )
    )
    overall_share = (
        training_totals.agg(F.sum("approved") / F.sum("seen")).first()[0]
        or _DEFAULT_APPROVED_SHARE
    )
    smoothed_share = (F.col("approved") + _PRIOR_MACHINES * overall_share) / (
        F.col("seen") + _PRIOR_MACHINES
    )
    estimate = F.greatest(
        F.coalesce(smoothed_share, F.lit(overall_share)) * machines, F.lit(1.0)
    )
    return (
        eligible_approvals.where(~is_before_cutoff | quantity.isNull())
        .join(broadcast_if_small(training_totals), "n_years", "left")
        .select(*approvals.columns, estimate.alias("estimate"))
    )
