"""Column expressions shared by the warehouse layers.

Every helper returns a native ``Column`` so that it compiles into whole-stage
code; none of them evaluates Python per row.
"""

from goldvein.functions.arith import int_div, int_mean, percent_of, repair_price, repair_sales
from goldvein.functions.dates import (
    month_boundaries,
    month_start,
    null_future_dates,
    parse_int_date,
    year_boundaries,
    year_start,
)
from goldvein.functions.text import (
    blank_to_null,
    decode_codes,
    fill_default,
    fold_key,
    full_name,
    normalize_country,
    split_product_key,
    strip_prefix,
    strip_separators,
    untrimmed,
)

__all__ = [
    "blank_to_null", "decode_codes", "fill_default", "fold_key", "full_name", "int_div", "int_mean",
    "month_boundaries", "month_start", "normalize_country", "null_future_dates", "parse_int_date",
    "percent_of", "repair_price", "repair_sales", "split_product_key", "strip_prefix",
    "strip_separators", "untrimmed", "year_boundaries", "year_start",
]
