"""Filter and enrich rows using the lookup table of planned countries and account managers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.operators.joins import broadcast_if_small
from batchwright.operators.tags import filter_live_rows
from batchwright.sources.tables import Tables
from batchwright.vocabulary import COUNTRY_CATEGORY


def filter_planned_countries(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Keep rows whose `country` exactly matches one in `countries`. Nulls never match."""
    return df.join(
        broadcast_if_small(countries.select("country")), "country", "left_semi"
    )


def mark_planned(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add a `planned` flag, true if the row's `country` is in `countries`."""
    planned_flags = countries.select("country", F.lit(True).alias("planned"))
    return df.join(broadcast_if_small(planned_flags), "country", "left").fillna(
        {"planned": False}
    )


def assign_manager(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the manager's name, email and phone for the row's `country`, or null if it has none."""
    managers = countries.select(
        "country", "manager_name", "manager_email", "manager_phone"
    )
    return df.join(broadcast_if_small(managers), "country", "left")


def get_known_countries(tables: Tables) -> DataFrame:
    """Return each distinct `country` that is planned or is the name of a live country tag."""
    country_tags = filter_live_rows(tables.tags).where(
        F.col("tag_category_id") == COUNTRY_CATEGORY
    )
    country_names = country_tags.select(F.col("name").alias("country")).dropna()
    return country_names.union(tables.countries.select("country")).distinct()
