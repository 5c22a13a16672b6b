"""Finds credentials in texts; a random forest removes what only looks like one.

Candidates are long runs of key characters, shorter ones that mix letters with digits,
passwords inside URLs, and any value that is assigned to a credential's name, however short
or long and whatever its characters.  The forest judges a candidate by its length, by how
often its characters change kind, by how much of it common words of the corpus cover, by
signs of paths, code and digests, and by the words around it.  It learns from labelled
findings: made-up ones of every kind, and those of the corpus whose kind is beyond doubt.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..staging import stage
from .workers import ready_workers

CANDIDATE = re.compile(r"(?<![^\W_])(?:[A-Za-z0-9+/_\-]{16,}={0,2}|(?=[A-Za-z+/_\-]*[0-9])(?=[0-9+/_\-]*[A-Za-z])[A-Za-z0-9+/_\-]{8,15})(?!\w)")
# Public formats of access keys and tokens.
KEY_FORMAT = re.compile(r"(AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{20,}|glpat-[\w-]{20}|sk_live_[A-Za-z0-9]{24,}")
CREDENTIAL = re.compile(r"passw|pwd|secret|token|api.?key|access.?key|auth|bearer|credential", re.I)
ASSIGNED = re.compile(r"(passw\w*|pwd|secret|token|\w*key|auth\w*|bearer|credential\w*)\W{0,2}\s?[=:]\s?\W{0,2}$", re.I)
# A value, in quotes or up to the next space, that is given to a credential's name.
GIVING = re.compile(r"[=:]+>?")
NAME = re.compile(r"(?:passw(?:or)?d|passphrase|pwd|secret|token|(?:api|access|secret|private|auth)[_\- ]?key|credential)[\"']?\s{0,3}$", re.I)
GIVEN = re.compile(r"""\s{0,3}(?:"([^"\r\n]+)"|'([^'\r\n]+)'|([^\s"'<>,;]+))""")
IN_URL = re.compile(r"://[^\s/:@]*:([^\s/@]+)@")
PATH = re.compile(r"://|www\.|/\w+/|\.\w{2,4}$")
CODE = re.compile(r"[A-Za-z_][\w.]*[(\[]|[A-Za-z_]\w*(\.[A-Za-z_]\w*)+$|\$?\{")  # a call, a subscript, an attribute, a placeholder
UUID = re.compile(r"[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}", re.I)
HEX = re.compile(r"[0-9a-f]+", re.I)
KINDS = str.maketrans({c: k for k, group in (("a", "abcdefghijklmnopqrstuvwxyz"), ("A", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), ("0", "0123456789"))
                       for c in group})


@dataclass(frozen=True)
class Finding:
    start: int
    value: str
    word: str  # everything up to the next white space
    before: str  # text in front of the value

    @property
    def quoted(self) -> bool:
        return self.before[-1:] in ("'", '"')

    @property
    def in_url(self) -> bool:
        return bool(re.search(r"://[^\s/@]*:$", self.before))

    def neighbours(self) -> list[str]:
        """The last words before the value, in lower case."""
        return re.findall(r"[a-z]+", self.before.lower())[-3:]


def given_spans(text: str) -> list[tuple[int, int]]:
    """Where passwords in URLs and values given to a credential's name stand, in order and apart."""
    spans = [m.span(1) for m in IN_URL.finditer(text)] if "://" in text else []
    for sign in GIVING.finditer(text):
        match = NAME.search(text[max(sign.start() - 24, 0) : sign.start()]) and GIVEN.match(text, sign.end())
        if match:
            start, end = match.span(match.lastindex)
            spans.append((start, start + len(text[start:end].rstrip(".)]}")) if match.lastindex == 3 else end))
    apart = []
    for start, end in sorted(spans):
        if start < end and (not apart or start >= apart[-1][1]):
            apart.append((start, end))
    return apart


def candidate_spans(text: str):
    """Where candidate values stand, in order and apart; a given value counts whole."""
    given, at = given_spans(text), 0
    for match in CANDIDATE.finditer(text):
        while at < len(given) and given[at][0] <= match.start():
            yield given[at]
            at += 1
        inside = at and match.start() < given[at - 1][1]
        if not inside and not (at < len(given) and given[at][0] < match.end()):
            yield match.span()
    yield from given[at:]


def candidates(text: str | None):
    """Candidate values of a whole text, in order."""
    for start, end in candidate_spans(text or ""):
        # A word holds at most what surrounds the value within 100 characters.
        left = re.split(r"\s", text[max(start - 100, 0) : start])[-1]
        right = re.split(r"\s", text[end : end + 100], maxsplit=1)[0]
        yield Finding(start, text[start:end], left + text[start:end] + right, text[max(start - 40, 0) : start])


def label(finding: Finding) -> int:
    """1 for a credential, 0 for a false positive, -1 where it isn't beyond doubt."""
    value = finding.value
    if KEY_FORMAT.fullmatch(value):
        return 1
    if not finding.quoted and not finding.in_url and (CODE.match(value) or value.isdigit() or value.isalpha()):
        return 0  # as in "token = lexer.next()", "token: 12" or "the secret: patience"
    if finding.in_url or ASSIGNED.search(finding.before):
        return 1 if re.search(r"\d", value) and not UUID.fullmatch(value) else -1
    plain = value.isalpha() and (value[1:].islower() or value.isupper())
    return 0 if plain or PATH.search(finding.word) or UUID.fullmatch(value) or HEX.fullmatch(value) and len(value) in (32, 40, 64) else -1


def describe(finding: Finding, common: frozenset, odds: dict) -> tuple:
    """What the forest sees of a finding; ``odds`` say how much a word before it speaks for a credential."""
    value, size = finding.value[:1000], len(finding.value)
    seen = len(value)
    kinds = value.translate(KINDS)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    lower, covered, at = value.lower(), 0, 0
    while at < seen:
        step = next((n for n in range(min(8, seen - at), 2, -1) if lower[at : at + n] in common), 0)
        covered += step
        at += step or 1
    given = finding.in_url or bool(NAME.search(re.split(r"[=:]+>?\s*[\"']?$", finding.before)[0]))
    return (size, changes / seen, len(set(value)) / seen, covered / seen, kinds.count("0") / seen, kinds.count("A") / seen,
            bool(PATH.search(finding.word)), value.count("/") / seen, bool(CREDENTIAL.search(finding.before)),
            finding.before.rstrip("\"' ")[-1:] in ("=", ":"), bool(CODE.match(value)) and not finding.quoted, bool(UUID.fullmatch(value)),
            bool(HEX.fullmatch(value)), given, finding.quoted or finding.in_url, sum(odds.get(w, 0.0) for w in finding.neighbours()))


# Lines around made-up values: {real} becomes a credential, {key} one of a public format, {w} a
# word of the corpus, {r} a rare one, {d} a number, {h32} and so on a digest, {u} a UUID.
REAL_LINES = ('password = "{real}"', "password: {real}", "PASSWORD={real}", 'db_password="{real}"', "{{'pwd': '{real}'}}", "pwd={real}; {w}", 'api_key = "{real}"',
              "export API_KEY={real}", 'token = "{real}"', "token: {real}", '"client_secret": "{real}"', "secret_key={real}", "auth_token='{real}'",
              "{w}://{w}:{real}@{w}.example/{w}", "access key: {real}", "{w}_secret = '{real}'",
              "{w} {key} {w}", "{key}", "{w}={key}")
FALSE_LINES = ("commit {h40}", "{w} in {h40} by {w}", "sha256 {h64}", "digest: {h64}", "checksum={h32}", "md5 {h32} {w}", "etag \"{h32}\"", "id {u}", "request_id={u}", "{w} = \"{u}\"",
               "token = {w}.{w}()", "token = {w}_{w}{d}({w}, {w})", "secret = {w}[{d}]", "password = {w}.{w}", "api_key = {w}.{w}_{w}[\"{w}\"]", "token = next({w})", "token: {d}", "the secret: {w}",
               "password: {w}", "password = {w}", "the secret: {r}", "password: {r}", "token: {r} {w}", "passwd={r}", "{r}{r}{r} {r}", "secret = {r}.{r}({r})", "/{w}/{w}/{w}/{w}{d}.txt", "http://{w}.example/{w}/{w}{d}", "{w}-{w}-{w}-{w}", "{w}_{w}_{w}_{d}", "{w} {w}{d}{d} {w}", "version {w}{d}-{d}",
               "key: {w}_{w}_{w}{d}", "author: {w}{d}{d}", "max_tokens = {d}", "{w}{w}{w}{w}{w}", "token = ${{{w}}}", "tokens = {w}{d}.{w}({w})")


def made_up_findings(common: frozenset, per_line: int = 60) -> list[tuple[int, Finding]]:
    """Labelled findings from the lines above, with words of the corpus in them; the same each time."""
    rng = random.Random(11)
    words = sorted(common) or ["some", "word", "other", "name"]
    chars = lambda letters, low, high: "".join(rng.choice(letters) for _ in range(rng.randint(low, high)))
    letters = "abcdefghijklmnopqrstuvwxyz"
    hexes = lambda n: chars("0123456789abcdef", n, n)

    def real():
        w = rng.choice(words)
        return rng.choice([w + chars("0123456789", 1, 4), w + rng.choice("0123456789") + rng.choice(words), w.title() + chars("0123456789!?$#", 2, 5), chars(letters + "0123456789", 6, 40),
                           chars(letters + letters.upper() + "0123456789", 8, 64), chars(letters + "0123456789!%^&*+-$#", 5, 24), hexes(32), hexes(40), hexes(40),
                           chars(letters.upper() + "0123456789", 16, 24), "-".join([w, rng.choice(words), chars("0123456789", 2, 3)])])

    found = []
    capitals, both = letters.upper() + "234567", letters + letters.upper() + "0123456789"
    rare = lambda: "".join(rng.choice("bcdfghklmnprstvz") + rng.choice("aeiou") for _ in range(rng.randint(2, 5)))
    for answer, lines in ((1, REAL_LINES), (0, FALSE_LINES)):
        for line in lines * per_line:
            secret = rng.choice(["AKIA" + chars(capitals, 16, 16), "ghp_" + chars(both, 36, 36), "sk_live_" + chars(both, 24, 30)]) if "{key}" in line else real()
            parts = {"{real}": lambda: secret, "{key}": lambda: secret, "{r}": rare, "{w}": lambda: rng.choice(words), "{d}": lambda: chars("0123456789", 1, 4), "{u}": lambda: "-".join(map(hexes, (8, 4, 4, 4, 12))),
                     "{h32}": lambda: hexes(32), "{h40}": lambda: hexes(40), "{h64}": lambda: hexes(64), "{{": lambda: "{", "}}": lambda: "}"}
            text = f"{rng.choice(words)} {rng.choice(words)} " * rng.randint(0, 2) + re.sub(r"\{\w+\}|\{\{|\}\}", lambda m: parts[m[0]](), line)
            found += [(answer, f) for f in candidates(text) if not answer or f.value == secret]
    return found


def word_odds(findings: list[tuple[int, list[str]]]) -> dict[str, float]:
    """Log odds of a credential after each word that stands before several labelled findings."""
    seen = {0: Counter(), 1: Counter()}
    for answer, words in findings:
        seen[answer].update(set(words))
    return {w: float(np.log((seen[1][w] + 1) / (seen[0][w] + 1))) for w in seen[0] | seen[1] if seen[0][w] + seen[1][w] >= 20}


class Forest:
    """Decision trees on random parts of the rows and features; a score is their mean leaf value."""

    def __init__(self, rows: np.ndarray, right: np.ndarray, trees: int = 25, depth: int = 8):
        random = np.random.default_rng(5)
        self.trees = [self.grow(rows[i], right[i], random, depth)
                      for i in (random.integers(0, len(rows), len(rows)) for _ in range(trees))]

    def grow(self, rows, right, random, depth):
        mean = float(right.mean())
        if depth == 0 or len(rows) < 4 or mean in (0.0, 1.0):
            return mean
        best = (np.inf, 0, 0.0)
        for feature in random.choice(rows.shape[1], int(np.ceil(np.sqrt(rows.shape[1]))), replace=False):
            values = np.unique(rows[:, feature])
            for cut in np.unique(np.quantile(values, np.linspace(0.05, 0.95, 15))) if len(values) > 1 else ():
                low = rows[:, feature] <= cut
                n, k = low.sum(), right[low].sum()
                if 0 < n < len(rows):
                    a, b = k / n, (right.sum() - k) / (len(rows) - n)
                    best = min(best, (n * a * (1 - a) + (len(rows) - n) * b * (1 - b), int(feature), float(cut)))
        if best[0] == np.inf:
            return mean
        low = rows[:, best[1]] <= best[2]
        return best[1], best[2], self.grow(rows[low], right[low], random, depth - 1), self.grow(rows[~low], right[~low], random, depth - 1)

    def score(self, row: tuple) -> float:
        total = 0.0
        for tree in self.trees:
            while isinstance(tree, tuple):
                tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
            total += tree
        return total / len(self.trees)


@dataclass(frozen=True)
class SecretScanner:
    forest: Forest
    common: frozenset
    odds: dict = field(default_factory=dict)
    least: float = 0.5

    def scan(self, text: str | None) -> list[tuple[int, int, float]]:
        """(start, length, score) of the credentials in a whole text."""
        found = []
        for one in candidates(text):
            score = self.forest.score(describe(one, self.common, self.odds))
            if score >= self.least:
                found.append((one.start, len(one.value), score))
        return found

    def redact(self, text: str | None, mark: str = "[secret]") -> str | None:
        """The text with every credential replaced; all else stays as it is."""
        for start, length, _ in reversed(self.scan(text)):
            text = text[:start] + mark + text[start + length :]
        return text


def common_words(docs: DataFrame, most: int = 5000) -> frozenset:
    """The most frequent words of three to eight letters in all documents."""

    def count(batches):
        for batch in batches:
            words = Counter()
            for text in batch["text"].dropna():
                words.update(w for w in text.split() if 2 < len(w) < 9)
            kept = [(w.lower(), n) for w, n in words.items() if w.isalpha()]
            yield pd.DataFrame(kept, columns=["word", "n"])

    counted = docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return frozenset(r["word"] for r in counted.orderBy(F.desc("n"), "word").limit(most).collect())


def train_secret_scanner(docs: DataFrame, per_label: int = 2000) -> SecretScanner:
    """Fit the forest on made-up findings and on up to ``per_label`` right and as many false ones of ``docs``, drawn by hash."""
    ready_workers(docs.sparkSession)
    common = common_words(docs)
    made_up = made_up_findings(common)
    odds = word_odds([(answer, one.neighbours()) for answer, one in made_up])

    def findings(batches):
        for batch in batches:
            rows = [(answer, one.value, list(map(float, describe(one, common, odds)))) for text in batch["text"] for one in candidates(text)
                    for answer in [label(one)] if answer >= 0]
            yield pd.DataFrame(rows, columns=["label", "value", "row"])

    # Values are stored as hashes only.
    labelled = stage(docs.select("text").mapInPandas(findings, "label int, value string, row array<double>")
                     .withColumn("value", F.xxhash64("value")).dropDuplicates(["value"]), "labelled-findings")
    drawn = [r for answer in (0, 1) for r in labelled.where(F.col("label") == answer).orderBy("value").limit(per_label).collect()]
    rows = [describe(one, common, odds) for _, one in made_up] + [r["row"] for r in drawn]
    return SecretScanner(Forest(np.array(rows, dtype=float), np.array([answer for answer, _ in made_up] + [r["label"] for r in drawn])), common, odds)


def find_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """doc_id, start, length, score and value_sha256 of every credential found in a whole text.

    ``start`` counts characters from 0.  The value itself isn't returned.  Null and empty
    texts hold none.
    """
    scanner = scanner or train_secret_scanner(docs)
    shared = docs.sparkSession.sparkContext.broadcast(scanner)

    @F.pandas_udf("array<struct<start:long,length:long,score:double,value_sha256:string>>")
    def scan(texts: pd.Series) -> pd.Series:
        def rows(text):
            return [(start, length, score, sha256(text[start : start + length].encode()).hexdigest())
                    for start, length, score in shared.value.scan(text)]
        return texts.map(rows)

    return docs.select("doc_id", F.explode(scan("text")).alias("found")).select("doc_id", "found.*")


def redact_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """``docs`` with the credentials in ``text`` replaced by a mark."""
    scanner = scanner or train_secret_scanner(docs)
    shared = docs.sparkSession.sparkContext.broadcast(scanner)

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.redact)

    return docs.withColumn("text", redact("text"))
