"""Text normalisation as native Spark column expressions.

``ascii_fold`` folds Latin letters with diacritics to plain ASCII.  The one-to-one
part of the mapping is generated from the Unicode database by a rule (every Latin
letter whose canonical decomposition is an ASCII letter followed by combining marks
maps to that letter); the letters that do not decompose are listed explicitly.
Everything runs inside the JVM as ``replace``/``translate``/``regexp_replace``, so
folding keeps whole-stage code generation and never ships rows to Python.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters without a canonical decomposition that still fold to ASCII, and the
# no-break space, which folds to a plain space.
EXTRA_FOLDS = {
    "ß": "ss", "ẞ": "SS",
    "æ": "ae", "Æ": "AE",
    "œ": "oe", "Œ": "OE",
    "ø": "o", "Ø": "O",
    "ł": "l", "Ł": "L",
    "đ": "d", "ð": "d", "Đ": "D", "Ð": "D",
    "þ": "th", "Þ": "TH",
    " ": " ",
}

# Combining diacritical marks, removed after the letters are folded.
COMBINING_MARKS = "[̀-ͯ]"

# Any character outside ASCII; text without one is returned as it is.
NON_ASCII = "[^\\x00-\\x7F]"


def _folds_to_ascii_letter(ch: str):
    nfd = unicodedata.normalize("NFD", ch)
    base, marks = nfd[0], nfd[1:]
    if not (base.isascii() and base.isalpha()):
        return None
    if all(unicodedata.category(m) == "Mn" for m in marks):
        return base
    return None


@functools.lru_cache(maxsize=1)
def fold_table() -> dict[str, str]:
    """The full character mapping of ``ascii_fold`` (one entry per folded character)."""
    table = {}
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        base = _folds_to_ascii_letter(ch)
        if base is not None:
            table[ch] = base
    table.update(EXTRA_FOLDS)
    return table


@functools.lru_cache(maxsize=1)
def _translate_args():
    single = {k: v for k, v in fold_table().items() if len(v) == 1}
    multi = tuple((k, v) for k, v in fold_table().items() if len(v) > 1)
    return "".join(single), "".join(single.values()), multi


def fold_python(text):
    """The same fold on a Python string (for tests and small helpers)."""
    if text is None:
        return None
    import re
    table = fold_table()
    out = "".join(table.get(ch, ch) for ch in text)
    return re.sub(COMBINING_MARKS, "", out)


def ascii_fold(col) -> Column:
    """Fold Latin letters with diacritics to ASCII, keeping case; other scripts stay.

    Null stays null and the empty string stays empty.  Folding is idempotent.
    """
    c = F.col(col) if isinstance(col, str) else col
    src, dst, multi = _translate_args()
    folded = c
    for k, v in multi:
        folded = F.replace(folded, F.lit(k), F.lit(v))
    folded = F.translate(folded, src, dst)
    folded = F.regexp_replace(folded, COMBINING_MARKS, "")
    return F.when(c.rlike(NON_ASCII), folded).otherwise(c)


def strip_spaces(col) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other spaces stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c)


def clean_text(col, fold=True, lower=True) -> Column:
    """Fold (optional), strip U+0020, lower-case (optional), in that order."""
    c = F.col(col) if isinstance(col, str) else col
    if fold:
        c = ascii_fold(c)
    c = strip_spaces(c)
    if lower:
        c = F.lower(c)
    return c


# The three cleaning profiles of the silver table.
PROFILE_PLACE = dict(fold=True, lower=True)     # state, country, city
PROFILE_TYPE = dict(fold=False, lower=True)     # brewery_type
PROFILE_NAME = dict(fold=True, lower=False)     # name


def is_blank(col) -> Column:
    """Non-null text that is empty or made only of Unicode white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & c.rlike("^\\p{IsWhite_Space}*$")


def alnum_key(col) -> Column:
    """Folded, lower-cased text keeping only a-z and 0-9 (a matching key)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.lower(ascii_fold(c)), "[^a-z0-9]", "")
