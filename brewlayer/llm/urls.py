"""URL filter: host and path rules first, a character language model for the rest.

Two variable-order Markov models, one of accepted and one of rejected URLs, give each
character a probability after up to five characters before it.  A URL that no rule
decides is kept if the accepted model explains it better, by an amount per character
that is calibrated on all URLs that the rules decide: each half of them is scored by the
counts of the other half.  The models themselves learn from both halves, so the rules'
judgement spreads to similar URLs elsewhere.

The models are tables of runs of characters and their counts, so they may grow with the
input.  URLs are scored by joining their runs to these tables.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..staging import stage

ORDER = 5  # characters of context at most
CHARACTERS = 256  # for the chance of a character never seen before
HALVES = (0, 1)  # of the decided URLs, by hash
MODELS = ("accepted", "rejected", *(f"{m}_without_{half}" for half in HALVES for m in ("accepted", "rejected")))
STEPS = 1000  # scores that agree to a thousandth count as equal when the threshold is set
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null.

    A rule's host fits itself and its subdomains; its path is a prefix.
    """
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        at = rule.index("/")
        inside = (host == rule[:at]) | host.endswith("." + rule[:at])
        fits.append(F.when(inside & path.startswith(rule[at:]), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def character_runs(text: Column) -> Column:
    """Each character of a text and its end, with the ``ORDER`` characters before it."""
    marked = F.split(F.concat(F.lit("\x02" * ORDER), text, F.lit("\x03")), "")
    # The outer transform splits a text once instead of once for each run.
    return F.transform(F.array(marked), lambda chars: F.transform(
        F.sequence(F.lit(1), F.size(chars) - ORDER), lambda i: F.array_join(F.slice(chars, i, ORDER + 1), "")))[0]


def run_chances(texts: DataFrame) -> DataFrame:
    """``run`` and the chance of its last character after the others, in a column for each of ``MODELS``.

    Chances are mixed over contexts of all lengths; rarer contexts lean more on shorter ones.
    """
    seen = {"accepted": F.col("verdict") == "allow", "rejected": F.col("verdict") == "block"}
    seen |= {f"{m}_without_{half}": of & (F.col("half") != half) for half in HALVES for m, of in seen.items()}
    counted = (texts.select(F.explode(character_runs(F.col("text"))).alias("run"), *(F.coalesce(seen[m], F.lit(False)).cast("long").alias(m) for m in MODELS))
               .groupBy("run").agg(*(F.sum(m).alias(m) for m in MODELS)))
    endings = F.explode(F.transform(F.sequence(F.lit(1), F.lit(ORDER + 1)), lambda n: F.substring("run", -n, n)))
    endings = counted.select(endings.alias("run"), *MODELS).groupBy("run").agg(*(F.sum(m).alias(m) for m in MODELS))
    context = Window.partitionBy(F.substring("run", F.lit(1), F.length("run") - 1))
    runs = stage(endings.select("run", F.length("run").alias("size"), *MODELS, *(F.sum(m).over(context).alias(f"{m}_all") for m in MODELS),
                                *(F.sum((F.col(m) > 0).cast("long")).over(context).alias(f"{m}_kinds") for m in MODELS)), "url-runs")
    shorter = None
    for size in range(1, ORDER + 2):
        own = runs.where(F.col("size") == size)
        if shorter is None:
            own = own.withColumns({f"{m}_shorter": F.lit(1 / CHARACTERS) for m in MODELS})
        else:
            own = own.withColumn("ending", F.substring("run", F.lit(2), F.lit(size))).join(shorter, "ending")
        chances = {m: (F.col(m) + F.col(f"{m}_kinds") * F.col(f"{m}_shorter")) / F.nullif(F.col(f"{m}_all") + F.col(f"{m}_kinds"), F.lit(0)) for m in MODELS}
        chances = own.select("run", *(F.coalesce(chances[m], f"{m}_shorter").alias(m) for m in MODELS))
        shorter = chances.select(F.col("run").alias("ending"), *(F.col(m).alias(f"{m}_shorter") for m in MODELS))
    return chances


def best_threshold(values: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The cut that judges the largest share of both kinds right, each weighing the same.

    ``good`` and ``bad`` count how many of each kind have each of the distinct, sorted ``values``.
    """
    right = (np.concatenate([[0], np.cumsum(bad)]) / max(bad.sum(), 1)
             + (good.sum() - np.concatenate([[0], np.cumsum(good)])) / max(good.sum(), 1))
    cut = int(np.argmax(right))
    edges = np.concatenate([[values[0] - 1], values, [values[-1] + 1]])
    return float((edges[cut] + edges[cut + 1]) / 2)


def score_urls(urls: DataFrame) -> tuple[DataFrame, float] | None:
    """(text, score) of the undecided among ``urls`` (text, verdict), and the least score to accept.

    A score is the log-likelihood difference per character, positive if the URL looks
    accepted.  All decided URLs set the least score, each scored by the counts of the half
    that it isn't in.  None if one of the verdicts is missing.
    """
    half = F.when(F.col("verdict").isNotNull(), F.pmod(F.xxhash64("text"), F.lit(len(HALVES))))
    urls = stage(urls.distinct().withColumns({"url_id": F.monotonically_increasing_id(), "half": half}), "urls")
    counts = {r["verdict"]: r["count"] for r in urls.where("verdict is not null").groupBy("verdict").count().collect()}
    if min(counts.get(v, 0) for v in ("allow", "block")) < 4:
        return None
    ratio = lambda end: F.log(F.col(f"accepted{end}") / F.col(f"rejected{end}"))
    ratios = run_chances(urls).select("run", ratio("").alias("ratio"), *(ratio(f"_without_{h}").alias(f"ratio_{h}") for h in HALVES))
    own = F.coalesce(*(F.when(F.col("half") == h, F.col(f"ratio_{h}")) for h in HALVES), "ratio")
    asked = urls.select("url_id", "half", F.explode(character_runs(F.col("text"))).alias("run"))
    scores = stage(asked.join(ratios, "run").groupBy("url_id").agg(F.avg(own).alias("score"))
                   .join(urls.select("url_id", "text", "verdict"), "url_id"), "url-scores")
    kinds = {kind: F.count(F.when(F.col("verdict") == kind, 1)).alias(kind) for kind in ("allow", "block")}
    tried = (scores.where("verdict is not null").groupBy(F.round(F.col("score") * STEPS).alias("step")).agg(*kinds.values())
             .orderBy("step").toPandas())
    least = best_threshold(tried["step"].to_numpy() / STEPS, tried["allow"].to_numpy(), tried["block"].to_numpy())
    return scores.where("verdict is null").select("text", "score"), least


def filter_urls(pages: DataFrame, url: str = "url", rules=RULES) -> DataFrame:
    """``pages`` with host, path, rule, verdict and score (null where a rule decides).

    URLs that are null or empty tell nothing and are blocked.  Where the rules decide no
    URL one way, there is nothing to compare and the others are allowed.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    parsed = pages.withColumns({"host": host, "path": path}).withColumn("ruled", matching_rule(F.col("host"), F.col("path"), rules))
    text = F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"^[^/?#]*?://", "")
    scored = score_urls(parsed.select(text.alias("text"), "ruled.verdict"))
    ruled, open_pages = parsed.where("ruled is not null").withColumn("score", F.lit(None).cast("double")), parsed.where("ruled is null")
    if scored is None:
        judged, passed = open_pages.withColumn("score", F.lit(None).cast("double")), F.lit(True)
    else:
        scores = scored[0].select(F.col("text").alias("scored_text"), "score")
        judged, passed = open_pages.join(scores, text == F.col("scored_text"), "left").drop("scored_text"), F.col("score") >= scored[1]
    by_model = F.when((F.coalesce(F.col(url), F.lit("")) != "") & passed, "allow").otherwise("block")
    return ruled.unionByName(judged).withColumns({"rule": F.col("ruled.rule"),
                                                  "verdict": F.coalesce(F.col("ruled.verdict"), by_model)}).drop("ruled")


def judge_page_urls(pages: DataFrame) -> DataFrame:
    """page_id, host, path, rule, verdict and score of every page."""
    return filter_urls(pages.select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "score")
