"""Column helpers: key normalisation, month decoding, value rules and formatting."""

from budgetlens.functions.formatting import format_compact, format_currency, result_sign
from budgetlens.functions.keys import normalize_key, squeeze, strip_unicode
from budgetlens.functions.months import (MONTH_LABELS, month_label_to_number, month_number_to_label,
                                         validate_month_end, whole_number)
from budgetlens.functions.rules import actual_first_value, final_value, final_value_branch, remaining

__all__ = [
    "MONTH_LABELS", "actual_first_value", "final_value", "final_value_branch", "format_compact",
    "format_currency", "month_label_to_number", "month_number_to_label", "normalize_key", "remaining",
    "result_sign", "squeeze", "strip_unicode", "validate_month_end", "whole_number",
]
