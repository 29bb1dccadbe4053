"""Column expressions: calendar parts, code decoding and validity rules."""

from starmart.functions.dates import date_parts, pickup_date, week_start
from starmart.functions.decode import decode_case, decode_map, payment_label, rate_label

__all__ = [
    "date_parts",
    "pickup_date",
    "week_start",
    "decode_case",
    "decode_map",
    "payment_label",
    "rate_label",
]
