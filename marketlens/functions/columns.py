"""Column expressions: blank handling, strict casts, durations, keys and ratios.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

# Money, weights and other exact amounts. The raw exports carry two decimals.
MONEY = DecimalType(18, 2)

# Text that stands for a NULL part of a surrogate key; equal keys need the
# same marker, so it keeps the value used by the warehouse's earlier builds.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

# How the raw exports write a time. Spark's own cast would also take a bare
# year, missing zeros and a zone, which it drops.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# How the error begins that stops a job on malformed text.
CANNOT_CONVERT = "cannot convert"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _type_name(data_type: DataType | str) -> str:
    return data_type if isinstance(data_type, str) else data_type.simpleString()


def _strict_cast_sql(source: str, data_type: DataType | str, what: str) -> str:
    type_name = _type_name(data_type)
    label = what.replace("'", "")
    quote = "''"
    message = f"concat('{CANNOT_CONVERT} {label}: {quote}', {source}, '{quote}')"
    converted = f"try_cast({source} AS {type_name})"
    if type_name.startswith("timestamp"):
        converted = f"CASE WHEN {source} RLIKE r'{TIME_PATTERN}' THEN {converted} END"
    return (
        f"CASE WHEN {source} IS NULL THEN CAST(NULL AS {type_name}) "
        f"ELSE coalesce({converted}, CAST(raise_error({message}) AS {type_name})) END"
    )


def blank_to_null(c: str | Column) -> Column:
    """Text with the empty string turned into NULL."""
    if isinstance(c, str):
        return F.expr(f"nullif({_quoted(c)}, '')")
    return F.nullif(c, F.lit(""))


def strict_cast(c: str | Column, data_type: DataType | str, what: str = "value") -> Column:
    """Cast text to ``data_type``; NULL stays NULL and text that does not convert fails the job.

    Times must be written in full, as ``yyyy-MM-dd HH:mm:ss``.

    The check does not depend on the session's ANSI setting: a non-NULL input
    whose conversion is NULL raises an error naming the offending text. A
    column given by name becomes one SQL expression, built with a single call.
    """
    if isinstance(c, str):
        return F.expr(_strict_cast_sql(_quoted(c), data_type, what))
    converted = c.try_cast(data_type)
    if _type_name(data_type).startswith("timestamp"):
        converted = F.when(c.rlike(TIME_PATTERN), converted)
    message = F.concat(F.lit(f"{CANNOT_CONVERT} {what}: '"), c, F.lit("'"))
    return F.when(c.isNull(), F.lit(None).cast(data_type)).otherwise(
        F.coalesce(converted, F.raise_error(message).cast(data_type))
    )


def typed(c: str, data_type: DataType | str) -> Column:
    """Staging conversion: blank becomes NULL, then a strict cast."""
    return F.expr(_strict_cast_sql(f"nullif({_quoted(c)}, '')", data_type, c))


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    Uses the day field of the exact interval between two zone-less timestamps,
    so 26 hours is 1, -26 hours is -1 and -11 hours is 0, in any session time
    zone. NULL if either side is NULL.
    """
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast("int")


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def surrogate_key(*parts: str | Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL parts replaced by a marker."""
    texts = [F.coalesce(_col(p).cast("string"), F.lit(NULL_KEY_PART)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """True division as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def total(c: str | Column) -> Column:
    """Exact sum of an amount column, widened to decimal(38,2) whatever the input precision."""
    return F.sum(_col(c)).cast("decimal(38,2)")


def mean_of_decimal(c: str | Column) -> Column:
    """Mean of an exact decimal column: its exact sum as a double over the non-NULL count."""
    return ratio(F.sum(_col(c)), F.count(_col(c)))


def flag_to_int(c: str | Column) -> Column:
    """Boolean flag as 1, 0 or NULL."""
    return _col(c).cast("int")
