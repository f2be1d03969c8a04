"""Comparable text of nested values, whatever their schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

# JSON text in pieces: quoted strings, numbers, and what lies between. Strings match possessively:
# Java's matcher otherwise calls itself for every character and a long one overflows the stack.
PIECES = r'"(?:[^"\\]++|\\.)*+"|[-+.0-9E]+|[^-+.0-9E"]+'


def _number_text(piece: Column) -> Column:
    """A number without exponent and without zeros at the end of its fraction; others unchanged."""
    plain = F.when(piece.contains("E"), piece.try_cast("decimal(38,18)").cast("string")).otherwise(piece)
    trimmed = F.regexp_replace(F.regexp_replace(plain, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.coalesce(trimmed, piece)


def variant_text(value: Column) -> Column:
    """A variant as JSON text that is equal for equal contents: keys in order at every depth, list
    elements in theirs, numbers by value."""
    text = F.to_json(value)
    pieces = F.regexp_extract_all(text, F.lit(PIECES), F.lit(0))
    return F.array_join(F.transform(pieces, lambda p: F.when(p.startswith('"'), p).otherwise(_number_text(p))), "")


def is_nested(kind: DataType) -> bool:
    return isinstance(kind, (ArrayType, MapType, StructType, VariantType))


def comparable(column: Column, kind: DataType) -> Column:
    """``column`` itself when its type can be ordered and compared, else its contents as text: structs,
    maps (with text keys), lists and variants, nested to any depth. The order of keys plays no part."""
    if isinstance(kind, VariantType):
        return variant_text(column)
    return variant_text(F.to_variant_object(column)) if is_nested(kind) else column
