"""Text folding and code cleaning, all as JVM-side expressions."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Letters of the Latin-1 and Latin Extended-A blocks mapped to their unaccented base letter.

    Built from the Unicode decomposition of each code point, so ``á`` -> ``a`` and ``ñ`` -> ``n``.
    """
    src, dst = [], []
    for code in range(0x00C0, 0x0180):
        ch = chr(code)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _PLAIN = _accent_table()


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_accents(c) -> Column:
    """Remove diacritics from Latin letters, also those stored as separate combining marks."""
    return F.translate(F.regexp_replace(_col(c), r"\p{M}+", ""), _ACCENTED, _PLAIN)


def fold_text(c) -> Column:
    """Case-fold, strip accents, collapse runs of blanks and trim: the key names are compared on."""
    return F.trim(F.regexp_replace(strip_accents(F.lower(_col(c))), r"\s+", " "))


def pad_code(c, width: int) -> Column:
    """Left-pad a territory code with zeros to ``width`` digits; null stays null."""
    s = _col(c)
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))


def title_word(c) -> Column:
    """Trim, then upper-case the first letter and lower-case the rest (``urbano `` -> ``Urbano``)."""
    s = F.trim(_col(c))
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def clean_nit(c) -> Column:
    """A supplier tax id without its check digit: text before the first '-', digits only.

    Returns null when nothing remains.
    """
    head = F.substring_index(_col(c), "-", 1)
    digits = F.regexp_replace(head, r"[^0-9]", "")
    return F.when(F.length(digits) > 0, digits)


def match_key(c) -> Column:
    """Place names compared ignoring case, accents and surrounding blanks."""
    return strip_accents(F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", "")))
