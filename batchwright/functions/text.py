"""Column expressions for parsing user-entered text: names, case keys, counts and years."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Use `\z` rather than `$`, which would also match before a trailing newline.
_CASE_KEY_PATTERN = r"\A([0-9]+)#[0-9]\z"
_COUNT_PATTERN = r"\A(-?[0-9]{1,18})(?:\.0)?\z"
# Matches a year with an optional `-<year>` suffix. The lookahead allows overlapping matches, so
# one year can end a range and start the next.
_YEAR_OR_RANGE_PATTERN = r"(?<![0-9])(?=(20[0-9]{2}(?:-20[0-9]{2})?)(?![0-9]))"


def starts_with_ci(name: Column, prefix: Column) -> Column:
    """Check for a case-insensitive prefix, ignoring word boundaries (`Perugia` matches `Peru`)."""
    return F.lower(name).startswith(F.lower(prefix))


def is_case_key(text: Column) -> Column:
    """Check whether the entire string is a case key: digits, `#` and one digit."""
    return text.rlike(_CASE_KEY_PATTERN)


def case_family(case_id: Column) -> Column:
    """Extract the digits before the `#` in a case key, or null if the key is malformed."""
    return F.nullif(F.regexp_extract(case_id, _CASE_KEY_PATTERN, 1), F.lit(""))


def normalize_case_key(text: Column) -> Column:
    """Remove whitespace from a case key and convert full-width digits and `＃` to ASCII."""
    return F.translate(
        F.regexp_replace(text, r"[\s\p{Z}]", ""),
        "０１２３４５６７８９＃",
        "0123456789#",
    )


def parse_count(cell: Column) -> Column:
    """Parse a sheet cell such as `12`, `-3` or `12.0` as an integer, or return null if invalid."""
    return F.regexp_extract(cell, _COUNT_PATTERN, 1).try_cast("bigint")


def named_years(text: Column) -> Column:
    """Extract distinct years (2000 to 2099) from free text, expanding ranges like `2021-2023`."""

    def expand_year_range(match: Column) -> Column:
        start_year = F.substring(match, 1, 4).cast("int")
        end_year = F.substring(match, -4, 4).cast("int")
        return F.sequence(start_year, F.greatest(start_year, end_year))

    matches = F.regexp_extract_all(text, F.lit(_YEAR_OR_RANGE_PATTERN), 1)
    return F.array_distinct(F.flatten(F.transform(matches, expand_year_range)))
