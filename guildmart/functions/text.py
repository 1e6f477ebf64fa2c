"""Text normalisation for matching person records. Warehouse keys are never normalised."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_text(column: str) -> Column:
    """Trim spaces and lowercase the text. Composed and decomposed Unicode accents remain distinct."""
    return F.lower(F.trim(column))


def normalise_text_or_null(column: str) -> Column:
    """Apply :func:`normalise_text` and convert blank text to null so that it never matches."""
    return F.nullif(normalise_text(column), F.lit(""))
