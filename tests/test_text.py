"""Folding, text profiles, number parsing and transliteration."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from brewlayer.functions.numbers import parse_decimal
from brewlayer.functions.text import ascii_fold, clean_text, fold_python, fold_table
from brewlayer.functions.transliterate import transliterate, transliterate_python
from brewlayer.session import ship_package

CASES = [
    ("São Paulo", "Sao Paulo"), ("Kärnten", "Karnten"), ("Québec", "Quebec"), ("München", "Munchen"),
    ("Île-de-France", "Ile-de-France"), ("", ""), (None, None),
    ("Straße", "Strasse"), ("Łódź", "Lodz"), ("Ærø", "AEro"), ("é", "e"), ("東京", "東京"),
    ("a b", "a b"), ("Þórður", "THordur"), ("Œuvre", "OEuvre"), ("서울 😀", "서울 😀"),
]


def fold_all(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r["f"] for r in df.select("i", ascii_fold("s").alias("f")).orderBy("i").collect()]


def test_fold_cases(spark):
    assert fold_all(spark, [c[0] for c in CASES]) == [c[1] for c in CASES]


def test_fold_table_follows_the_decomposition_rule():
    table = fold_table()
    assert len(table) > 400
    for ch, out in table.items():
        assert out.isascii()
        nfd = unicodedata.normalize("NFD", ch)
        if len(out) == 1 and ch != " " and nfd[0].isascii():
            assert nfd[0] == out


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=30),
                min_size=200, max_size=200))
def test_fold_laws(spark, texts):
    once = fold_all(spark, texts)
    assert once == [fold_python(t) for t in texts]
    assert fold_all(spark, once) == once
    for t, f in zip(texts, once):
        if t.isascii():
            assert f == t
        assert len([c for c in f if c.isupper()]) >= len([c for c in t if c.isascii() and c.isupper()])


def test_profiles_strip_only_spaces(spark):
    df = spark.createDataFrame([(" \tKärnten  ",), ("   ",), (None,)], "s string")
    out = [r[0] for r in df.select(clean_text("s")).collect()]
    assert out == ["\tkarnten", "", None]
    kept = [r[0] for r in df.select(clean_text("s", fold=False, lower=False)).collect()]
    assert kept == ["\tKärnten ", "", None]


def test_decimal_parsing_is_strict_and_never_fails(spark):
    values = [" 50.5 ", "n/a", "", "1.5d", "1_0", "-12", "1e3", "+.5", "5.", "\t7\n", "200", None, "0x10", "NaN"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    out = [r[0] for r in df.orderBy("i").select(parse_decimal("s")).collect()]
    assert out == [50.5, None, None, None, None, -12.0, 1000.0, 0.5, 5.0, 7.0, 200.0, None, None, None]


def test_transliteration_reaches_ascii(spark):
    assert transliterate_python("서울") == "seoul"
    assert transliterate_python("ビール") == "bi-ru"
    assert transliterate_python("Москва") == "Moskva"
    assert transliterate_python("Αθήνα") == "Athina"
    assert transliterate_python("Straße") == "Strasse"
    assert transliterate_python("麦酒") == "??"
    ship_package(spark)
    df = spark.createDataFrame([("がぎ ぱ",), (None,), ("Łódź",)], "s string")
    assert [r[0] for r in df.select(transliterate("s")).collect()] == ["gagi pa", None, "Lodz"]


def test_python_fold_wraps_any_transliterator(spark):
    from brewlayer.functions.transliterate import python_fold
    ship_package(spark)
    df = spark.createDataFrame([("abc",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(python_fold("s", str.upper)).collect()] == ["ABC", "", None]


def test_letter_signs_fold_and_folding_twice_changes_nothing(spark):
    df = spark.createDataFrame([("\u212bre \u00c5re \u212a",)], ["s"])
    once = df.select(ascii_fold("s").alias("s"))
    assert once.first()[0] == "Are Are K" == once.select(ascii_fold("s")).first()[0]


def test_ideographs_get_readings(spark):
    df = spark.createDataFrame([("麦酒 東京",), ("ビール",)], ["s"])
    assert [r[0] for r in df.select(transliterate("s")).collect()][0] == "mai jiu dong jing"
