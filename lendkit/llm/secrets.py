"""Finding secrets in texts: known forms, and long strings that look random.

Known forms are found by regular expressions.  Other long strings are judged by two Markov
models of characters, one of random strings and one of ordinary identifiers: the mean
log-likelihood ratio of a string's character pairs tells which of them it follows.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Known forms in the order in which spans with one start are listed.  An assigned value has
#: 8 characters at least, which is tested afterwards: a shorter one still ends the search there.
FORMS = {"assign": ASSIGNED, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"(?<![0-9a-f])[0-9a-f]{32,}"}
LEAST_ASSIGNED = 8
CHARACTERS = r"[A-Za-z0-9+/_=-]"
#: Strings that the models judge, and those that teach them what is ordinary.
JUDGED = rf"(?<!{CHARACTERS}){CHARACTERS}{{20,}}"
IDENTIFIER = rf"(?<!{CHARACTERS}){CHARACTERS}{{8,}}"
ALPHABET_SIZE = 67
CODES = 128
SPANS = "array<struct<start:bigint,form:int,end:bigint,kind:string,text:string>>"


def _found(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _spans(text: Column, found: Column, pattern: str, kind: str, form: int) -> Column:
    """Where the strings ``found`` by ``pattern`` start and end, in code points."""
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["gap"])
        end = start + F.length(match["found"])
        span = F.struct(
            start.alias("start"), F.lit(form).alias("form"), end.alias("end"), F.lit(kind).alias("kind"), match["found"].alias("text")
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))
    matches = F.arrays_zip(gaps.alias("gap"), found.alias("found"))
    return F.when(F.size(found) > 0, F.aggregate(matches, start, add)["spans"]).otherwise(F.array().cast(SPANS))


def labelled_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Strings of ``docs`` labelled by the known forms: ``string`` and ``secret``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    values = F.concat(
        F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(2)), *(_found(text, FORMS[k]) for k in ("access", "hex"))
    )
    rest = F.regexp_replace(text, "|".join(FORMS.values()), " ")
    secrets = docs.select(F.explode(values).alias("string"), F.lit(True).alias("secret"))
    ordinary = docs.select(F.explode(_found(rest, IDENTIFIER)).alias("string"), F.lit(False).alias("secret"))
    return secrets.where(F.length("string") >= LEAST_ASSIGNED).union(ordinary)


def _pairs(string: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use(a, b)`` for each two neighbouring characters, in a time that grows with the length."""
    characters, others = F.split(string, ""), F.length(string) - 1
    return F.zip_with(F.slice(characters, 1, others), F.slice(characters, 2, others), use)


def learn_characters(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratios of all pairs of ASCII characters, secret to ordinary.

    ``labelled`` has ``string`` and ``secret``.  Pairs are counted by Spark; the driver gets a
    row per pair and label.  Without examples of one kind, its characters count as even.
    """
    pairs = _pairs(F.col("string"), lambda a, b: F.concat(a, b))
    strings = labelled.where((F.length("string") > 1) & F.col("string").rlike(r"^\p{ASCII}+$"))
    counted = strings.select("secret", F.explode(pairs).alias("pair")).groupBy("secret", "pair").count().collect()
    counts = {(r["secret"], r["pair"]): r["count"] for r in counted}
    before = Counter()
    for (secret, pair), n in counts.items():
        before[secret, pair[0]] += n

    def log_chance(secret: bool, a: str, b: str) -> float:
        return math.log((counts.get((secret, a + b), 0) + 1) / (before[secret, a] + ALPHABET_SIZE))

    codes = [chr(i) for i in range(CODES)]
    return [log_chance(True, a, b) - log_chance(False, a, b) for a in codes for b in codes]


def randomness(string: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of an ASCII string's character pairs: above 0 looks random."""
    table = F.from_json(F.lit(json.dumps([round(r, 4) for r in ratios])), "array<double>")
    ratio = lambda a, b: F.get(table, F.ascii(a) * CODES + F.ascii(b))
    return F.aggregate(_pairs(string, ratio), F.lit(0.0), lambda total, r: total + r) / (F.length(string) - 1)


def secret_spans(docs: DataFrame, ratios: list[float], least_randomness: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` with the arrays of spans ``_known`` and ``_secrets``; columns of these names are replaced.

    A span has ``kind``, ``start``, ``end`` (exclusive, in code points) and ``text``.  ``_known``
    has the known forms, each kind without overlaps; ``_secrets`` also strings of at least 20
    characters that overlap none of them and look random.  Both are sorted by start.  A NULL
    or empty text has none.
    """
    text, patterns = F.coalesce(F.col(text_col), F.lit("")), FORMS | {"random": JUDGED}
    own = [c for c in docs.columns if c not in ("_known", "_secrets")]
    found = docs.select(*own, F.struct(*(_found(text, p).alias(k) for k, p in patterns.items())).alias("_known"))
    spans = {k: _spans(text, F.col("_known")[k], p, k, i) for i, (k, p) in enumerate(patterns.items())}
    long_enough = lambda s: F.length(F.regexp_extract(s["text"], ASSIGNED, 2)) >= LEAST_ASSIGNED
    spans["assign"] = F.filter(spans["assign"], long_enough)
    known = F.sort_array(F.concat(*(spans[k] for k in FORMS)))
    placed = found.select(*own, known.alias("_known"), spans["random"].alias("_secrets"))
    apart = lambda s: ~F.exists("_known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    random = F.filter("_secrets", lambda s: apart(s) & (randomness(s["text"], ratios) > least_randomness))
    return placed.withColumn("_secrets", F.sort_array(F.concat("_known", random)))


def find_secrets(docs: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``known`` and ``secrets`` of each row of ``docs``: the spans of ``secret_spans``.

    Other columns are left out, repeated rows are searched each and an empty table gives no row.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return secret_spans(rows, ratios).select("doc_id", F.col("_known").alias("known"), F.col("_secrets").alias("secrets"))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mark``."""

    def cut(state: Column, span: Column) -> Column:
        between = F.substr(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], between, F.lit(mark))).otherwise(state["out"])
        return F.struct(out.alias("out"), F.greatest(state["at"], span["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    rest = lambda state: F.concat(state["out"], F.substr(text, (state["at"] + 1).cast("int")))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)
