"""Column-expression helpers shared by all jobs (JVM-side, no Python UDFs)."""

from tidesheet.functions.parse import (
    DATE_FORMATS,
    DECIMAL_PATTERN,
    is_finite_number,
    nan_to_null,
    parse_date,
    parse_decimal,
    parse_flag,
    parse_flag_or_number,
    parse_rating,
    parse_yes_no,
)
from tidesheet.functions.pii import REDACTED, holds_pii, is_personal_column, redact, redact_records
from tidesheet.functions.text import (
    MISSING_TOKENS,
    blank_to_null,
    has_edge_whitespace,
    is_blank,
    name_key,
    normalize_header,
    null_missing_tokens,
    title_case,
    trim_ws,
)

__all__ = [
    "DATE_FORMATS", "DECIMAL_PATTERN", "MISSING_TOKENS", "REDACTED",
    "blank_to_null", "has_edge_whitespace", "holds_pii", "is_blank", "is_finite_number",
    "is_personal_column", "name_key", "nan_to_null", "normalize_header", "null_missing_tokens",
    "parse_date", "parse_decimal", "parse_flag", "parse_flag_or_number", "parse_rating",
    "parse_yes_no", "redact", "redact_records", "title_case", "trim_ws",
]
