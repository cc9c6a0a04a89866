"""Tenure and fee facts pulled out of a detail page's tenure list by fixed patterns.

Each fact is capture group 1 of the first match anywhere in the text, case-insensitive, with
Unicode-aware ``\\s``, ``\\w`` and ``\\d`` and ``.`` stopping only at a newline. The capture keeps
its case and loses white space at both ends; no match gives '' (never NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from homeledger.functions.text import strip_ws

# The fact patterns, one per stored column. Flags (?iUd): ignore case, Unicode classes,
# only '\n' ends a line for '.'.
TENURE_PATTERNS = {
    "tenure": r"tenure:?\s*(\w+)",
    "time_remaining_on_lease": r"\((\d+)\s*years\)",
    "service_charge": r"service charge:?\s*(£[\d,]+(?:\sper\syear)?|\w+\s\w+)",
    "council_tax_band": r"council tax band:?\s*([A-Z])",
    "ground_rent": r"ground rent:?\s*(£[\d,]+)",
    "ground_rent_review": r"ground rent date of next review:?\s*(.+)",
}

_FLAGS = "(?iUd)"


def tenure_fact(text: Column, pattern: str) -> Column:
    """Stripped group 1 of the first match of ``pattern``; '' when nothing matches."""
    return strip_ws(F.regexp_extract(text, _FLAGS + pattern, 1))


def tenure_facts(text: Column, patterns: dict[str, str] | None = None) -> list[Column]:
    """The six facts as named columns, in stored column order. NULL text gives NULL facts."""
    patterns = patterns or TENURE_PATTERNS
    return [tenure_fact(text, p).alias(name) for name, p in patterns.items()]
