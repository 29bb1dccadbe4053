"""Code-to-label decoding as native expressions.

Both forms stay inside whole-stage codegen: a literal map lookup and a
searched CASE. Neither needs a Python worker or a broadcast variable.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schema import PAYMENT_TYPE_LABELS, RATE_CODE_LABELS, UNKNOWN_LABEL


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_map(c: str | Column, mapping: dict, default: str) -> Column:
    """Look ``c`` up in a literal map; unmapped values and NULL give ``default``."""
    m = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    code = _col(c)
    return F.when(code.isNull(), F.lit(default)).otherwise(
        F.coalesce(F.try_element_at(m, code), F.lit(default))
    )


def decode_case(c: str | Column, mapping: dict, default: str) -> Column:
    """Searched CASE over ``mapping``; NULL and other values take ``default``."""
    code = _col(c)
    expr = None
    for k, v in mapping.items():
        expr = F.when(code == F.lit(k), F.lit(v)) if expr is None else expr.when(code == F.lit(k), F.lit(v))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def rate_label(c: str | Column = "RatecodeID") -> Column:
    """Rate-code label of a RatecodeID column."""
    return decode_map(c, RATE_CODE_LABELS, UNKNOWN_LABEL)


def payment_label(c: str | Column = "payment_type") -> Column:
    """Payment-type label of a payment_type column."""
    return decode_case(c, PAYMENT_TYPE_LABELS, UNKNOWN_LABEL)
