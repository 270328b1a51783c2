"""Column expressions shared by the operators.

Every helper returns a ``Column`` built from Spark's built-in functions, so the
expressions stay inside whole-stage code generation and never call Python per row.
"""

from tillbook.functions.dates import (
    day_key,
    local_date,
    month_key,
    to_date_lit,
    to_ts_lit,
)
from tillbook.functions.money import (
    MONEY,
    SUM_MONEY,
    money,
    open_balance,
    round_half_away,
    round_half_up,
    sum_money,
)
from tillbook.functions.text import (
    is_blank,
    is_missing_text,
    normalize_phone,
    utf16_length,
    utrim,
)

__all__ = [
    "MONEY",
    "SUM_MONEY",
    "day_key",
    "is_blank",
    "is_missing_text",
    "local_date",
    "money",
    "month_key",
    "normalize_phone",
    "open_balance",
    "round_half_away",
    "round_half_up",
    "sum_money",
    "to_date_lit",
    "to_ts_lit",
    "utf16_length",
    "utrim",
]
