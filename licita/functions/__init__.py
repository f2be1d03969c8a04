"""Column expressions: parsing the API's text fields, calendar parts and text folding."""

from licita.functions.numbers import money, whole_number
from licita.functions.periods import calendar_parts, half_of_year, quarter_label, semester_label
from licita.functions.rows import row_digest
from licita.functions.text import clean_nit, fold_text, match_key, pad_code, title_word
from licita.functions.timeparse import time_text, utc_time, version_time

__all__ = [
    "calendar_parts",
    "clean_nit",
    "fold_text",
    "match_key",
    "half_of_year",
    "money",
    "pad_code",
    "quarter_label",
    "row_digest",
    "semester_label",
    "time_text",
    "title_word",
    "utc_time",
    "version_time",
    "whole_number",
]
