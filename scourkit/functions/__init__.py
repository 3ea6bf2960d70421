"""Column expressions: text clean-up, counts, dates, tokens, prices, codes."""

from scourkit.functions.codes import encode_category, gender_code, round_half_up
from scourkit.functions.counts import (
    count_for_profile,
    count_or_null,
    count_or_zero,
    count_reject_reason,
    leading_digits,
)
from scourkit.functions.prices import price_currency, price_value
from scourkit.functions.text import (
    capitalize_words,
    clean_columns,
    fold_text,
    is_blank,
    newlines_to_spaces,
    preserve_text,
    strip_newlines,
    title_case,
)
from scourkit.functions.tokens import explode_tokens, is_kept_token, kept_tokens, split_words

__all__ = [
    "capitalize_words", "clean_columns", "count_for_profile",
    "count_or_null", "count_or_zero", "count_reject_reason",
    "encode_category", "explode_tokens", "fold_text", "gender_code", "is_blank",
    "is_kept_token", "kept_tokens", "leading_digits", "newlines_to_spaces",
    "preserve_text", "price_currency", "price_value",
    "round_half_up", "split_words", "strip_newlines", "title_case",
]
