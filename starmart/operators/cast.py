"""Casting named columns in place, leniently or strictly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_ISO_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_TWELVE_HOUR_TIME = r"^(\d{2})/(\d{2})/(\d{4}) (0[1-9]|1[0-2]):(\d{2}:\d{2}) ([AP])M\z"


def text_to_time(text: Column) -> Column:
    """A wall-clock time from ``yyyy-MM-dd HH:mm:ss`` or ``MM/dd/yyyy hh:mm:ss AM``; NULL for any other text."""
    part = lambda i: F.regexp_extract(text, _TWELVE_HOUR_TIME, i)
    hour = F.coalesce(part(4).try_cast("int"), F.lit(0)) % 12 + F.when(part(6) == "P", 12).otherwise(0)
    day = F.concat_ws("-", part(3), part(1), part(2))
    rewritten = F.concat(day, F.lit(" "), F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), part(5))
    return F.when(text.rlike(_ISO_TIME), text).when(text.rlike(_TWELVE_HOUR_TIME), rewritten).try_cast("timestamp_ntz")


def cast_columns(table: DataFrame, types: dict[str, str], strict: bool = False) -> DataFrame:
    """Cast the columns named in ``types`` to those types; all other columns stay as they are.

    Columns of any type can be cast. A value that cannot be cast becomes NULL. With ``strict`` the table is first read once to
    look for such values, and a ``ValueError`` names the columns that hold any, so nothing
    is written from a table that does not fit. Empty text counts as NULL in either mode.
    """
    is_text = {name: isinstance(table.schema[name].dataType, StringType) for name in types}
    given = {name: F.when(F.col(name) != "", F.col(name)) if is_text[name] else F.col(name) for name in types}
    cast = {
        name: text_to_time(given[name]).cast(kind) if is_text[name] and kind.startswith("timestamp") else given[name].try_cast(kind)
        for name, kind in types.items()
    }
    if strict:
        failures = table.select([F.count_if(given[n].isNotNull() & cast[n].isNull()).alias(n) for n in types]).first().asDict()
        if any(failures.values()):
            raise ValueError("values that can't be cast: " + ", ".join(f"{n} ({k})" for n, k in failures.items() if k))
    return table.withColumns(cast)
