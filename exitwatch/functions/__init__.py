"""Column -> Column expressions: cell parsing, null-safe numerics, report formats."""

from exitwatch.functions.cells import (
    NUMERAL_PATTERN, cell_kind, is_blank, is_numeral, is_reported, parse_mdy_date,
    parse_number, parse_whole, trim_ws,
)
from exitwatch.functions.numeric import finite_or_null, round_half_away, safe_div, signed_log

__all__ = [
    "NUMERAL_PATTERN", "cell_kind", "is_blank", "is_numeral", "is_reported", "parse_mdy_date",
    "parse_number", "parse_whole", "trim_ws", "finite_or_null", "round_half_away", "safe_div",
    "signed_log",
]
