"""Edge-case tests for column expressions."""

from datetime import date

from pyspark.sql import functions as F

from batchwright.functions.labels import batch_number, format_outreach_tags
from batchwright.functions.text import case_family, named_years
from batchwright.functions.times import utc_date, utc_month, utc_week
from batchwright.operators.campaigns import match_campaign_country
from tests.support import at, rows


def assert_maps_values(
    spark, column_fn, expected: dict, data_type: str = "string"
) -> None:
    df = spark.createDataFrame([(value,) for value in expected], f"value {data_type}")
    assert dict(rows(df.withColumn("result", column_fn(F.col("value"))))) == expected


def test_batch_number(spark):
    expected = {
        "Batch 7": 7,
        "Batch No. 08": 8,
        "Batch 2 of 13": 13,
        "Batch " + "9" * 18: 10**18 - 1,
        "Batch " + "0" * 19: None,
        "Batch 7 ": None,
        "Batch 7\n": None,
        "Batch ７": None,
        None: None,
    }
    assert_maps_values(spark, batch_number, expected)


def test_outreach_tags_are_null_without_country(spark):
    def format_tags(country):
        return format_outreach_tags(country, F.lit(None), F.lit(3))

    assert_maps_values(
        spark, format_tags, {"Peru": "Peru,Batch 3,Send Scheduled Emails", None: None}
    )


def test_case_family(spark):
    malformed = ["12#34", "#3", " 12#3", "12#3\n", "12＃3", "", None]
    assert_maps_values(
        spark, case_family, {"12#3": "12", "012#3": "012", **dict.fromkeys(malformed)}
    )


def test_named_years(spark):
    expected = {
        "2022, 2023, 2022": [2022, 2023],
        "2019-2021-2023": [2019, 2020, 2021, 2022, 2023],
        "2023-2021": [2023, 2021],
        "2021 - 2023": [2021, 2023],
        "2021--2023": [2021, 2023],
        "FY2022x 20231 12024": [2022],
        "2020-20245": [2020],
        "1999-2001 2100": [2001],
        "n/a": [],
        None: None,
    }
    assert_maps_values(spark, named_years, expected)


def test_date_truncation_uses_utc_regardless_of_session_time_zone(spark):
    def truncate_to_periods(timestamp):
        return F.array(utc_date(timestamp), utc_week(timestamp), utc_month(timestamp))

    expected = {
        at("2024-03-31T23:59:59.999999"): [
            date(2024, 3, 31),
            date(2024, 3, 25),
            date(2024, 3, 1),
        ],
        at("2024-04-01"): [date(2024, 4, 1)] * 3,
        at("1969-12-31T23:00"): [
            date(1969, 12, 31),
            date(1969, 12, 29),
            date(1969, 12, 1),
        ],
    }
    assert_maps_values(spark, truncate_to_periods, expected, "timestamp")


def test_campaign_matches_all_countries_by_name_prefix(spark):
    names = [("NIGERIA 1",), (" Niger",), ("ørsvale",), ("",), (None,)]
    campaigns = spark.createDataFrame(names, "campaign_name string")
    countries = spark.createDataFrame(
        [("Niger",), ("Nigeria",), ("Ørsvale",), ("",)], ["country"]
    )
    assert rows(match_campaign_country(campaigns, countries)) == [
        ("", ""),
        (" Niger", ""),
        ("NIGERIA 1", ""),
        ("NIGERIA 1", "Niger"),
        ("NIGERIA 1", "Nigeria"),
        ("ørsvale", ""),
        ("ørsvale", "Ørsvale"),
    ]
