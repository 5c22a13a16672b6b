"""Spellings that one edit turns into a more frequent one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST = 100  # characters of a spelling that is found by leaving out each of its letters


def lookup_keys(text: str) -> Column:
    """Hashes of which two spellings share at least one if one edit turns one into the other.

    These are of the text itself and of the text without each of its characters.  A long
    text has four others instead: one edit leaves its beginning or its end as it was.
    """
    size = F.length(text)
    without = F.transform(F.sequence(F.lit(1), size), lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, size))))
    shorter = F.when(size <= LONGEST + 1, F.array_append(without, F.xxhash64(text))).otherwise(F.array().cast("array<bigint>"))

    def halves(length):
        half = F.floor(length / 2).cast("int") - 1
        return [F.xxhash64(length, F.lit("start"), F.substring(text, F.lit(1), half)), F.xxhash64(length, F.lit("end"), F.substring(text, size - half + 1, half))]

    longer = F.when(size >= LONGEST, F.array(*halves(size), *halves(size - 1))).otherwise(F.array().cast("array<bigint>"))
    return F.array_distinct(F.concat(shorter, longer))


def one_edit_apart(a: str, b: str) -> Column:
    """Whether inserting, deleting or replacing a character, or swapping two neighbours, turns a into b."""
    steps = F.levenshtein(a, b, 2)
    swapped = F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))) == F.col(b))
    return (steps == 1) | F.when((steps == 2) & (F.length(a) == F.length(b)), swapped).otherwise(False)


def likely_misspellings(counts: DataFrame, scope: list[str], spelling: str = "spelling", n: str = "n") -> DataFrame:
    """Spellings with a neighbour of greater count: ``scope``, spelling, suggestion and both counts.

    ``counts`` has one row per ``scope`` and spelling; null is a value in the scope and no
    spelling.  The suggestion is the neighbour with the greatest count, then the least text.
    """
    known = counts.where(F.col(spelling).isNotNull()).select(*scope, F.col(spelling).alias("spelling"), F.col(n).alias("n"))
    keyed = known.withColumn("key", F.explode(lookup_keys("spelling")))
    a = keyed.select(*[F.col(c).alias(f"__{c}") for c in scope], "key", F.col("spelling").alias("a"), F.col("n").alias("n_a"))
    b = keyed.select(*scope, "key", F.col("spelling").alias("b"), F.col("n").alias("n_b"))
    here = a["key"] == b["key"]
    for c in scope:
        here = here & a[f"__{c}"].eqNullSafe(b[c])
    pairs = a.join(b, here & (F.col("n_a") < F.col("n_b"))).where(one_edit_apart("a", "b"))
    # Of the greatest counts the least text: sorted ascending by the negative count.
    best = pairs.groupBy(*scope, "a", "n_a").agg(F.min(F.struct((-F.col("n_b")).alias("minus"), "b")).alias("best"))
    return best.select(*scope, F.col("a").alias("spelling"), F.col("best.b").alias("suggestion"), F.col("n_a").alias("n_breweries"),
                       (-F.col("best.minus")).alias("n_suggestion"))
