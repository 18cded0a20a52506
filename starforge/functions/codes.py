"""Decoding of source codes into business labels.

The CRM customer rules label unknown values ``UNKNOWN``; every other rule uses
the source's own spelling ``UNKOWN``. Both are kept so published values match
what downstream users already filter on.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.text import strip_trailing_cr

UNKNOWN = "UNKNOWN"
UNKNOWN_ERP = "UNKOWN"

# CRM marital status codes.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
# CRM gender codes.
GENDER_CODES = {"F": "Female", "M": "Male"}
# ERP gender codes and words.
GENDER_WORDS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# CRM product line codes.
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other sales", "T": "Touring"}
# ERP country codes; other non-blank values pass through.
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def map_codes(code: Column, mapping: Mapping[str, str], otherwise: Column) -> Column:
    """A ``CASE`` over ``code`` with one branch per mapping entry."""
    expr = None
    for key, label in mapping.items():
        cond = code == F.lit(key)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(otherwise)


def _normalized(col: Column) -> Column:
    return F.upper(F.trim(col))


def decode_marital_status(col: Column, unknown: str = UNKNOWN) -> Column:
    """``S`` Single, ``M`` Married after trim and upper-case; anything else, NULL included, ``unknown``."""
    return map_codes(_normalized(col), MARITAL_STATUS, F.lit(unknown))


def decode_gender_code(col: Column, unknown: str = UNKNOWN) -> Column:
    """``F`` Female, ``M`` Male after trim and upper-case; words such as ``Female`` are ``unknown``."""
    return map_codes(_normalized(col), GENDER_CODES, F.lit(unknown))


def decode_product_line(col: Column, unknown: str = UNKNOWN_ERP) -> Column:
    """``M`` Mountain, ``R`` Road, ``S`` Other sales, ``T`` Touring; else ``unknown``."""
    return map_codes(_normalized(col), PRODUCT_LINES, F.lit(unknown))


def normalize_gender(col: Column, unknown: str = UNKNOWN_ERP) -> Column:
    """ERP gender: a trailing CR and spaces removed, ``F``/``FEMALE`` Female, ``M``/``MALE`` Male, else ``unknown``."""
    return map_codes(F.upper(F.trim(strip_trailing_cr(col))), GENDER_WORDS, F.lit(unknown))


def normalize_country(col: Column, unknown: str = UNKNOWN_ERP) -> Column:
    """ERP country: codes become names in any case, blank or NULL is ``unknown``, other values stay trimmed."""
    cleaned = F.trim(strip_trailing_cr(col))
    return F.when(F.coalesce(cleaned, F.lit("")) == "", F.lit(unknown)).otherwise(
        map_codes(F.upper(cleaned), COUNTRY_CODES, cleaned)
    )


def resolve_by_precedence(
    primary: Column, fallback: Column, unknown: str = UNKNOWN, default: str = UNKNOWN_ERP
) -> Column:
    """The primary source's value unless it is ``unknown`` or NULL, then the fallback, then ``default``."""
    return F.when(primary.isNotNull() & (primary != F.lit(unknown)), primary).otherwise(
        F.coalesce(fallback, F.lit(default))
    )
