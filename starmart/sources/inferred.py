"""Delivered CSV files whose columns aren't known in advance: types from the values, one table from all files.

A value fits some of the types int, bigint, double, timestamp and string. Which ones is a
small number with a bit for each type, and the types that fit a whole column are the
bits that all its values share. So types come from one ``bit_and`` per file and column, which
Spark combines inside each task, and those of a column over all files from the files' own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize
from starmart.sources.csv import HEADER_BROADCAST_ROWS, line_text, unquoted

#: Types in order of preference; bit i of a value's fits stands for type i.
TYPES = ("int", "bigint", "double", "timestamp_ntz", "string")

#: Types by the names that reports use.
TYPE_NAMES = {kind: kind.removesuffix("_ntz") for kind in TYPES}

_WHOLE = r"^-?[0-9]+\z"
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def fits(value: Column) -> Column:
    """The types that fit a text, one bit for each of TYPES."""
    whole = value.rlike(_WHOLE)
    tests = [
        whole & value.try_cast("int").isNotNull(),
        whole & value.try_cast("bigint").isNotNull(),
        value.rlike(_NUMBER),
        value.rlike(_TIME) & value.try_cast("timestamp_ntz").isNotNull(),
        F.lit(True),
    ]
    bits = [F.when(test, F.lit(1 << i)).otherwise(F.lit(0)) for i, test in enumerate(tests)]
    return sum(bits[1:], bits[0])


def first_fit(bits: Column, names: dict[str, str]) -> Column:
    """The name of the first type whose bit is set; string where there are no values."""
    found = F.lit(names["string"])
    for i in reversed(range(len(TYPES) - 1)):
        found = F.when(bits.bitwiseAND(1 << i) != 0, F.lit(names[TYPES[i]])).otherwise(found)
    return found


def _headers_and_fields(lines: DataFrame, broadcast_rows: int) -> tuple[DataFrame, DataFrame]:
    """(source_file, names) of every file with a header, and (source_file, line_no, names, fields) of its accepted lines."""
    cleaned = lines.select("source_file", "line_no", line_text("line").alias("text")).where("text <> ''")
    fields = F.split("text", ",", -1)
    headers = materialize(
        cleaned.where("line_no = 1").select("source_file", F.transform(fields, unquoted).alias("names")), "csv-names"
    )
    known = F.broadcast(headers) if headers.count() <= broadcast_rows else headers
    data = cleaned.where("line_no > 1").join(known, "source_file").where(F.size(fields) == F.size("names"))
    return headers, data.select("source_file", "line_no", "names", fields.alias("fields"))


def _schemas(headers: DataFrame, data: DataFrame) -> DataFrame:
    """(source_file, position, column_name, value_count, own, shared): the types that fit a column in its file and in all files."""
    value = unquoted(F.col("field"))
    values = data.select("source_file", F.posexplode("fields").alias("at", "field")).select("source_file", "at", value.alias("value"))
    found = values.where("value <> ''").groupBy("source_file", "at").agg(F.count("*").alias("n"), F.bit_and(fits(F.col("value"))).alias("own"))
    columns = headers.select("source_file", F.posexplode("names").alias("at", "column_name"))
    per_file = materialize(columns.join(found, ["source_file", "at"], "left"), "file-schemas")
    shared = per_file.groupBy("column_name").agg(F.bit_and("own").alias("shared"))
    return per_file.join(shared, "column_name").select(
        "source_file", (F.col("at") + 1).alias("position"), "column_name", F.coalesce("n", F.lit(0)).cast("long").alias("value_count"), "own", "shared"
    )


def _free_names(wanted: list[str], taken: list[str]) -> list[str]:
    """Names for the columns of one table: Spark tells them apart regardless of case, so later ones get a number."""
    used, out = {t.lower() for t in taken}, []
    for name in wanted:
        free, number = name or "unnamed", 1
        while free.lower() in used:
            number += 1
            free = f"{name or 'unnamed'}_{number}"
        used.add(free.lower())
        out.append(free)
    return out


def inferred_scan(lines: DataFrame, broadcast_rows: int = HEADER_BROADCAST_ROWS) -> tuple[DataFrame, DataFrame]:
    """Read delivered CSV lines by their headers; returns the schema report and the table of all files.

    ``lines`` holds (source_file, line_no, line). A file without a header in line 1 gives nothing, and lines with
    another number of fields than their header are left out. The report has a row per file and header column, with the
    type that fits the file's values and the one that fits the column in all files.

    The table holds ``source_file``, ``line_no`` and every column of any file, in the order of their names, typed to fit
    all files. A file without a column has NULL there, and of a name that it repeats the first column counts. Names that
    differ only in case, or equal the first two, get a number.
    """
    headers, data = _headers_and_fields(lines, broadcast_rows)
    schemas = materialize(_schemas(headers, data), "schemas")
    report = schemas.select(
        "source_file", "position", "column_name", "value_count",
        first_fit(F.col("own"), TYPE_NAMES).alias("inferred_type"), first_fit(F.col("shared"), TYPE_NAMES).alias("table_type"),
    )
    kinds = schemas.select("column_name", first_fit(F.col("shared"), dict(zip(TYPES, TYPES))).alias("kind")).distinct()
    columns = [(r.column_name, r.kind) for r in kinds.orderBy("column_name").collect()]
    names = _free_names([name for name, _ in columns], ["source_file", "line_no"])

    def value(name: str, kind: str) -> Column:
        at = F.array_position("names", F.lit(name)).cast("int")
        text = unquoted(F.when(at > 0, F.try_element_at("fields", at)))
        return F.when(text != "", text).cast(kind)

    table = data.select("source_file", "line_no", *[value(*c).alias(name) for c, name in zip(columns, names, strict=True)])
    return report, table
