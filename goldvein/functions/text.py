"""Text cleansing and key-matching expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"

# Code lists used to decode the source systems' abbreviations.  Matching
# ignores case and surrounding spaces; the spelled-out label is accepted too.
MARITAL_STATUS_CODES = {"Single": ("S",), "Married": ("M",)}
GENDER_CODES = {"Female": ("F",), "Male": ("M",)}
PRODUCT_LINE_CODES = {"Mountain": ("M",), "Road": ("R",), "Other Sales": ("S",), "Touring": ("T",)}
# Country codes the ERP system uses next to full names.
COUNTRY_ALIASES = {"Germany": ("DE",), "United States": ("US", "USA")}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def fill_default(c: Column | str, value) -> Column:
    """Replace NULL by a default value."""
    return F.coalesce(_col(c), F.lit(value))


def fold_key(c: Column | str) -> Column:
    """Business-key form used for joining and grouping text keys.

    Source systems compare keys ignoring case and trailing spaces, so keys are
    matched on their upper-cased, right-trimmed form.
    """
    return F.upper(F.rtrim(_col(c)))


def decode_codes(c: Column | str, mapping: dict[str, tuple[str, ...]], default: str = NOT_AVAILABLE) -> Column:
    """Decode a code column ignoring case and padding; unknown values give ``default``."""
    key = F.upper(F.trim(_col(c)))
    expr = None
    for label, codes in mapping.items():
        accepted = [code.upper() for code in codes] + [label.upper()]
        expr = (F.when if expr is None else expr.when)(key.isin(accepted), F.lit(label))
    return expr.otherwise(F.lit(default))


def normalize_country(c: Column | str, aliases: dict[str, tuple[str, ...]] = COUNTRY_ALIASES) -> Column:
    """Expand country codes; blank or NULL becomes ``n/a``; anything else passes through trimmed."""
    trimmed = F.trim(_col(c))
    key = F.upper(trimmed)
    expr = F.when(F.coalesce(trimmed, F.lit("")) == "", F.lit(NOT_AVAILABLE))
    for label, codes in aliases.items():
        expr = expr.when(key.isin([code.upper() for code in codes]), F.lit(label))
    return expr.otherwise(trimmed)


def split_product_key(c: Column | str, category_len: int = 5, number_from: int = 7) -> tuple[Column, Column]:
    """Split a product key into (category id, product number).

    The category id is the first ``category_len`` characters with ``-`` turned
    into ``_``; the product number starts at character ``number_from``.  Keys
    shorter than that are kept whole as the product number.
    """
    key = F.trim(_col(c))
    category_id = F.translate(F.substring(key, 1, category_len), "-", "_")
    number = F.when(F.length(key) >= number_from, F.substring(key, number_from, 1 << 30)).otherwise(key)
    return category_id, number


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix``, ignoring case."""
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in prefix)
    return F.regexp_replace(_col(c), "(?i)^" + escaped, "")


def strip_separators(c: Column | str, separator: str = "-") -> Column:
    """Remove every occurrence of ``separator``."""
    return F.translate(_col(c), separator, "")


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by a space and trimmed; NULL when both are missing."""
    return F.nullif(F.trim(F.concat_ws(" ", _col(first), _col(last))), F.lit(""))


def untrimmed(c: Column | str) -> Column:
    """True when the text differs from itself with leading and trailing spaces removed."""
    col = _col(c)
    return col != F.trim(col)
