"""Column rules: ``Column -> Column`` expressions built only from Spark built-ins."""

from starforge.functions.codes import (
    UNKNOWN,
    UNKNOWN_ERP,
    decode_gender_code,
    decode_marital_status,
    decode_product_line,
    normalize_country,
    normalize_gender,
    resolve_by_precedence,
)
from starforge.functions.measures import derive_unit_price, repair_sales_amount
from starforge.functions.parse import (
    fill_missing,
    null_after,
    parse_compact_date,
    parse_iso_date,
    parse_unsigned_id,
    parse_whole_number,
)
from starforge.functions.text import (
    category_id_of,
    product_code_of,
    remove_key_separator,
    strip_key_prefix,
    strip_trailing_cr,
    trim_spaces,
)

__all__ = [
    "UNKNOWN",
    "UNKNOWN_ERP",
    "category_id_of",
    "decode_gender_code",
    "decode_marital_status",
    "decode_product_line",
    "derive_unit_price",
    "fill_missing",
    "null_after",
    "normalize_country",
    "normalize_gender",
    "parse_compact_date",
    "parse_iso_date",
    "parse_unsigned_id",
    "parse_whole_number",
    "product_code_of",
    "remove_key_separator",
    "repair_sales_amount",
    "resolve_by_precedence",
    "strip_key_prefix",
    "strip_trailing_cr",
    "trim_spaces",
]
