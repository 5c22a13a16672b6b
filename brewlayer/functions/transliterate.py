"""Transliteration of text in any script to ASCII (names and places).

Latin letters fold as in ``ascii_fold``; Greek and Cyrillic letters map through
the small tables below; Hangul syllables are romanised by their jamo (Revised
Romanization), and kana by Hepburn syllables, with voiced forms derived from the
base syllable.  CJK ideographs get the readings of the ICU library that comes with
Spark, asked once per application.  Characters without a rule become ``?``.  Runs as an
Arrow-batched Python helper inside tasks.
"""

from __future__ import annotations

import functools
import unicodedata

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import fold_table

# Greek letters (lower case) to Latin.
GREEK = {
    "α": "a", "β": "v", "γ": "g", "δ": "d", "ε": "e", "ζ": "z", "η": "i", "θ": "th",
    "ι": "i", "κ": "k", "λ": "l", "μ": "m", "ν": "n", "ξ": "x", "ο": "o", "π": "p",
    "ρ": "r", "σ": "s", "ς": "s", "τ": "t", "υ": "y", "φ": "f", "χ": "ch", "ψ": "ps", "ω": "o",
}

# Cyrillic letters (lower case) to Latin.
CYRILLIC = {
    "а": "a", "б": "b", "в": "v", "г": "g", "д": "d", "е": "e", "ё": "e", "ж": "zh",
    "з": "z", "и": "i", "й": "i", "к": "k", "л": "l", "м": "m", "н": "n", "о": "o",
    "п": "p", "р": "r", "с": "s", "т": "t", "у": "u", "ф": "f", "х": "kh", "ц": "ts",
    "ч": "ch", "ш": "sh", "щ": "shch", "ъ": "", "ы": "y", "ь": "", "э": "e", "ю": "iu",
    "я": "ia", "і": "i", "ї": "i", "є": "ie", "ґ": "g", "ў": "u",
}

# Hangul jamo in Revised Romanization: initial consonants, vowels, final consonants.
HANGUL_INITIALS = ["g", "kk", "n", "d", "tt", "r", "m", "b", "pp", "s", "ss", "", "j", "jj", "ch", "k", "t", "p", "h"]
HANGUL_VOWELS = ["a", "ae", "ya", "yae", "eo", "e", "yeo", "ye", "o", "wa", "wae", "oe", "yo", "u", "wo", "we",
                 "wi", "yu", "eu", "ui", "i"]
HANGUL_FINALS = ["", "k", "k", "k", "n", "n", "n", "t", "l", "k", "m", "l", "l", "l", "p", "l", "m", "p", "p",
                 "t", "t", "ng", "t", "t", "k", "t", "p", "t"]

# Hiragana syllables in Hepburn romanisation (katakana map to the same sounds).
KANA = {
    "あ": "a", "い": "i", "う": "u", "え": "e", "お": "o",
    "か": "ka", "き": "ki", "く": "ku", "け": "ke", "こ": "ko",
    "さ": "sa", "し": "shi", "す": "su", "せ": "se", "そ": "so",
    "た": "ta", "ち": "chi", "つ": "tsu", "て": "te", "と": "to",
    "な": "na", "に": "ni", "ぬ": "nu", "ね": "ne", "の": "no",
    "は": "ha", "ひ": "hi", "ふ": "fu", "へ": "he", "ほ": "ho",
    "ま": "ma", "み": "mi", "む": "mu", "め": "me", "も": "mo",
    "や": "ya", "ゆ": "yu", "よ": "yo",
    "ら": "ra", "り": "ri", "る": "ru", "れ": "re", "ろ": "ro",
    "わ": "wa", "ゐ": "wi", "ゑ": "we", "を": "wo", "ん": "n",
    "ぁ": "a", "ぃ": "i", "ぅ": "u", "ぇ": "e", "ぉ": "o", "っ": "tsu", "ゃ": "ya", "ゅ": "yu", "ょ": "yo", "ゎ": "wa",
    "ゕ": "ka", "ゖ": "ke", "ー": "-", "・": " ",
}

# Consonant changes of the voicing marks (dakuten, handakuten) on a kana syllable.
VOICED = {"k": "g", "s": "z", "t": "d", "h": "b", "f": "b", "c": "j"}
SEMI_VOICED = {"h": "p", "f": "p"}
SPECIAL_VOICED = {"shi": "ji", "chi": "ji", "tsu": "zu", "u": "vu"}

UNKNOWN = "?"


def _hangul(cp: int) -> str:
    s = cp - 0xAC00
    return HANGUL_INITIALS[s // 588] + HANGUL_VOWELS[(s % 588) // 28] + HANGUL_FINALS[s % 28]


def _kana(ch: str):
    parts = unicodedata.normalize("NFD", ch)
    base, marks = parts[0], parts[1:]
    cp = ord(base)
    if 0x30A1 <= cp <= 0x30F6:
        base = chr(cp - 0x60)
    sound = KANA.get(base)
    if sound is None:
        return None
    if "゙" in marks:
        sound = SPECIAL_VOICED.get(sound) or VOICED.get(sound[0], sound[0]) + sound[1:]
    elif "゚" in marks:
        sound = SEMI_VOICED.get(sound[0], sound[0]) + sound[1:]
    return sound


@functools.lru_cache(maxsize=4096)
def _char(ch: str) -> str:
    cp = ord(ch)
    if cp < 128:
        return ch
    table = fold_table()
    if ch in table:
        return table[ch]
    if 0xAC00 <= cp <= 0xD7A3:
        return _hangul(cp)
    if unicodedata.category(ch) == "Mn":
        return ""
    base = unicodedata.normalize("NFD", ch)[0]
    for script in (GREEK, CYRILLIC):
        low = base.lower()
        if low in script:
            out = script[low]
            return out.capitalize() if base != low else out
    kana = _kana(ch)
    if kana is not None:
        return kana
    compat = "".join(c for c in unicodedata.normalize("NFKD", ch) if unicodedata.category(c) != "Mn")
    if compat and compat.isascii():
        return compat
    if unicodedata.category(ch).startswith("Z"):
        return " "
    return UNKNOWN


def transliterate_python(text, readings=None):
    """ASCII transliteration of one string; null stays null.

    ``readings`` maps ideographs to Latin syllables, which are parted by spaces.
    """
    if text is None:
        return None
    if not readings or text.isascii():
        return "".join(map(_char, text))
    out = []
    for before, ch in zip(" " + text, text):
        reading = readings.get(ch)
        out.append(_char(ch) if reading is None else " " + reading if before in readings else reading)
    return "".join(out)


@functools.lru_cache(maxsize=1)
def ideograph_readings(application: str):
    """Broadcast table of the Latin reading of each unified CJK ideograph."""
    spark = SparkSession.active()
    signs = [chr(cp) for block in ((0x3400, 0x4DC0), (0x4E00, 0xA000)) for cp in range(*block)]
    latin = spark._jvm.com.ibm.icu.text.Transliterator.getInstance("Han-Latin; Latin-ASCII").transliterate("\n".join(signs))
    found = zip(signs, (reading.strip() for reading in latin.split("\n")))
    return spark.sparkContext.broadcast({sign: reading for sign, reading in found if reading and reading.isascii()})


def transliterate(col) -> Column:
    """Transliterate text of every script to ASCII (Arrow-batched helper)."""
    readings = ideograph_readings(SparkSession.active().sparkContext.applicationId)
    return python_fold(col, lambda text: transliterate_python(text, readings.value))


def python_fold(col, transliterator) -> Column:
    """Any Python ``str -> str`` function as a null-safe Arrow-batched column function.

    Null and the empty string pass through untouched; use it for scripts or rules
    the native ``ascii_fold`` does not cover.
    """
    def apply(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t if t == "" else transliterator(t), na_action="ignore")

    udf = F.pandas_udf(apply, T.StringType())
    c = F.col(col) if isinstance(col, str) else col
    return udf(c)
