"""Column helpers shared by all jobs."""

from caseledger.functions.lists import sorted_join
from caseledger.functions.measures import gigabytes, translation_units, utf16_length
from caseledger.functions.text import (
    blank_to_null,
    fold,
    has_text,
    person_name,
    same_text,
    text_differs,
    text_in,
)
from caseledger.functions.timeutil import in_period, ts_literal

__all__ = [
    "blank_to_null",
    "fold",
    "gigabytes",
    "has_text",
    "in_period",
    "person_name",
    "same_text",
    "sorted_join",
    "text_differs",
    "text_in",
    "translation_units",
    "ts_literal",
    "utf16_length",
]
