"""Text helpers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    """``text`` with A to Z in lower case; letters of other alphabets stay as they are."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
