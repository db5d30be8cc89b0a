"""Column expressions: missing-value tokens, text normalization, strict parsers and calendar helpers."""

from clinicore.functions.parsing import (
    DEFAULT_AS_OF,
    WEEKDAYS,
    age_years,
    exact_money,
    hour_of_time,
    mask_out_of_range,
    month_label,
    parse_date,
    parse_number,
    parse_time,
    sum_money,
    weekday_name,
)
from clinicore.functions.text import (
    NA_TOKENS,
    full_name,
    is_missing,
    na_to_null,
    normalize_title,
    normalize_upper,
    recode,
    strip_unicode,
)

__all__ = [
    "DEFAULT_AS_OF",
    "NA_TOKENS",
    "WEEKDAYS",
    "age_years",
    "exact_money",
    "full_name",
    "hour_of_time",
    "is_missing",
    "mask_out_of_range",
    "month_label",
    "na_to_null",
    "normalize_title",
    "normalize_upper",
    "parse_date",
    "parse_number",
    "parse_time",
    "recode",
    "strip_unicode",
    "sum_money",
    "weekday_name",
]
