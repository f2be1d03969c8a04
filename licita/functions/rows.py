"""Whole-row identity as one narrow column."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(cols: Sequence[str]) -> Column:
    """SHA-256 of the row's fields as JSON text, 32 bytes.

    Two rows get the same digest exactly when they are equal on every field, null equal to null
    (a null field is left out of the JSON, an empty text is not), barring a SHA-256 collision.
    Grouping, joining or deduplicating on the digest moves 32 bytes per row through a shuffle
    instead of every field.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256))
