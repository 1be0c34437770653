"""Lenient parsing of feed text: malformed dates and numbers become null.

Each cast is guarded by a format check, because Spark's casts accept values that are invalid in the feeds
(``12d``, ``0x1p3``, ``Infinity``, a bare year) and because a failed cast costs one exception per row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, lower, trim

_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Possessive quantifiers keep matching linear-time on very long runs of digits.
_NUMBER_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def parse_date(field: str) -> Column:
    """Parse the first ten characters as a valid ``yyyy-MM-dd`` date, ignoring any trailing time or time zone."""
    return expr(
        f"if(`{field}` RLIKE r'{_DATE_PATTERN}', try_cast(left(`{field}`, 10) AS date), NULL)"
    )


def _parse_number_sql(field: str) -> str:
    """Build SQL to parse a number. A fast path skips the regex for the common case of short, unsigned decimals."""
    column = f"`{field}`"
    value = f"try_cast({column} AS double)"
    return f"""CASE
        WHEN {column} >= '0' AND octet_length({column}) < 20 AND btrim({column}, '0123456789') IN ('', '.') THEN {value}
        WHEN {column} RLIKE r'{_NUMBER_PATTERN}' AND abs({value}) < double('Infinity') THEN {value}
    END"""


def parse_number(field: str) -> Column:
    """Parse ASCII decimal text as a finite double. A sign, fraction, exponent and surrounding spaces are allowed."""
    return expr(_parse_number_sql(field))


def parse_week_number(field: str) -> Column:
    """Parse a source-reported week number, accepting any numeric representation of an integer from 1 to 53."""
    weeks = "sequence(1, 53)"
    return expr(
        f"try_element_at(map_from_arrays(CAST({weeks} AS array<double>), {weeks}), {_parse_number_sql(field)})"
    )


def is_blank(field: str) -> Column:
    """Check whether text is null, empty or only spaces."""
    return coalesce(trim(field), lit("")) == ""


def folded(field: str) -> Column:
    """Trim and lowercase text so that keys match regardless of case or surrounding spaces."""
    return lower(trim(field))
