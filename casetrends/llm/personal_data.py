"""Personal data in texts, found by fixed patterns and by weak supervision.

E-mail and IP addresses, card and phone numbers in standard form are always reported.  Other
spellings ("ann (at) mail (dot) org", national phone numbers, dotted card numbers, IPv6) are only
candidates.  Three kinds of labelers vote on every span: a strict pattern, gazetteers of name
endings, number prefixes and reserved ranges, and the words around it.  Expectation-maximisation
estimates how reliable each labeler is without any labelled text, and a span classifier trained on
the resulting probabilities decides about the candidates.

Votes and features take few values, so the corpus is summed up exactly as counts per combination.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.llm.common import map_documents

KINDS = ["email", "ip", "card", "phone"]
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_LOOSE = [
    ("email", re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}"
                         r"(?: ?(?:[(\[]dot[)\]]|\.) ?[A-Za-z0-9-]{1,63}){1,8}", re.I)),
    ("ip", re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])")),
    ("card", re.compile(r"(?<![0-9._/])[0-9]{4}(?:[._/][0-9]{4}){3}(?![0-9._/])")),
    ("phone", re.compile(r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])")),
]
_ENDINGS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu", "us"}
_NEAR = {
    "email": {"email", "e-mail", "mail", "contact", "write", "correo", "courriel"},
    "ip": {"ip", "address", "host", "server", "client", "login"},
    "card": {"card", "credit", "visa", "mastercard", "karte", "carte", "tarjeta", "payment"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "fax", "telefon", "teléfono", "téléphone"},
}
_AGAINST = {"version", "isbn", "invoice", "order", "part", "serial", "section", "ticket", "model", "sku"}
_WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)?")


def _luhn(digits: str) -> bool:
    turned = [int(d) for d in reversed(digits)]
    return sum(turned[::2] + [2 * d - 9 * (d > 4) for d in turned[1::2]]) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around every @: the local part is the whole run before it, so no search backtracks."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def standard_spans(text: str) -> list[tuple[str, int, int]]:
    """Personal data in standard form: (kind, start, end) in code points, by kind, then start."""
    found = [("email", *s) for s in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p) < 4 and int(p or 0) < 256 for p in (q.lstrip("0") for q in m[0].split(".")))]
    for m in _CARD.finditer(text):
        if 16 <= m.end() - m.start() <= 37:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text)
              if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def candidate_spans(text: str, standard: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Other spellings of personal data that touch no standard span and no earlier candidate."""
    lowered = text.lower()
    written_at = "at)" in lowered or "at]" in lowered
    digits = _DIGIT.search(text) is not None
    taken: list[tuple[int, int]] = []  # disjoint and in order, so one look decides about an overlap
    for start, end in sorted((s, e) for _, s, e in standard):
        if taken and start < taken[-1][1]:
            taken[-1] = taken[-1][0], max(end, taken[-1][1])
        else:
            taken.append((start, end))
    found = []
    for kind, pattern in _LOOSE:
        if written_at if kind == "email" else digits or kind == "ip" and ":" in text:
            for m in pattern.finditer(text):
                at = bisect_left(taken, (m.end(),))
                if not at or taken[at - 1][1] <= m.start():
                    taken.insert(at, m.span())
                    found.append((kind, *m.span()))
    return found


def judged(text: str, kind: str, start: int, end: int, standard: bool) -> tuple[int, ...]:
    """Votes of the labelers on a span (1 for, -1 against, 0 none) and its features."""
    span = text[start:end]
    digits = "".join(filter(str.isdigit, span))
    if kind == "email":
        known = 1 if re.split(r"[^A-Za-z0-9]+", span.lower().rstrip(")]"))[-1] in _ENDINGS else -1
    elif kind == "ip":
        known = -1 if span.startswith(("0.", "127.", "255.", "10.", "192.168.")) else 0
    elif kind == "card":
        known = 1 if digits[0] in "3456" and _luhn(digits) else -1
    else:
        known = -1 if len(set(digits)) < 3 or digits[-10:-9] in ("0", "1") else 1
    near = {w.lower() for w in _WORD.findall(text[max(0, start - 40):start] + " | " + text[end:end + 20])}
    context = -1 if near & _AGAINST else 1 if near & _NEAR[kind] else 0
    glued = int(start > 0 and text[start - 1].isalnum() or text[end:end + 1].isalnum())
    return (int(standard), known, context, KINDS.index(kind), glued, min(3, len(span) // 10))


_PATTERN = ["strict", "known", "context", "kind", "glued", "length"]


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: dict[tuple[int, ...], int] = {}
        for text in batch["text"]:
            if text:
                fixed = standard_spans(text)
                for spans, standard in ((fixed, True), (candidate_spans(text, fixed), False)):
                    for span in spans:
                        key = judged(text, *span, standard)
                        counts[key] = counts.get(key, 0) + 1
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=[*_PATTERN, "n"], dtype="int64")


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote combination marks personal data, by expectation-maximisation.

    ``votes`` holds -1, 0 or 1 per labeler.  Labelers are taken as independent given the truth;
    the first guess is their sum, and small pseudo-counts keep each better than chance at first.
    """
    truth = 1 / (1 + np.exp(-2.0 * votes.sum(axis=1)))
    for _ in range(rounds):
        log_odds = np.full(len(votes), math.log((counts @ truth + 1) / (counts @ (1 - truth) + 1)))
        for labeler in votes.T:
            yes = np.array([counts @ (truth * (labeler == v)) + p for v, p in ((-1, 1), (0, 2), (1, 4))])
            no = np.array([counts @ ((1 - truth) * (labeler == v)) + p for v, p in ((-1, 4), (0, 2), (1, 1))])
            log_odds += np.log(yes / yes.sum() / (no / no.sum()))[labeler + 1]
        truth = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return truth


def _design(patterns: np.ndarray) -> np.ndarray:
    """Span features for the classifier; whether the form is standard is no feature."""
    _, known, context, kind, glued, length = patterns.T
    return np.column_stack([np.ones(len(patterns)), known, context == 1, context == -1, glued,
                            *(kind == k for k in range(len(KINDS))), length / 3]).astype(float)


def train_span_classifier(docs: DataFrame) -> np.ndarray:
    """Weights of the span classifier, trained on the votes over all of ``docs``."""
    rows = (docs.select("text").mapInPandas(_counted, ", ".join(f"{c} long" for c in [*_PATTERN, "n"]))
            .groupBy(*_PATTERN).agg(F.sum("n").alias("n")).orderBy(*_PATTERN).toPandas())
    patterns, counts = rows[_PATTERN].to_numpy(np.int64).reshape(-1, len(_PATTERN)), rows["n"].to_numpy(float)
    x = _design(patterns)
    weights = np.zeros(x.shape[1])
    if not len(counts):
        return weights
    truth = reliabilities(patterns[:, :3], counts)
    share = counts / counts.sum()
    for _ in range(30):  # Newton steps for logistic regression with a ridge
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (p - truth)) + 1e-3 * weights
        weights -= np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights)), slope)
    return weights


def personal_spans(text: str | None, weights: np.ndarray) -> tuple[list, list]:
    """Standard spans, and the candidates that the classifier accepts."""
    if not text:
        return [], []
    fixed = standard_spans(text)
    loose = candidate_spans(text, fixed)
    if loose:
        accepted = _design(np.array([judged(text, *s, False) for s in loose])) @ weights > 0
        loose = [s for s, yes in zip(loose, accepted) if yes]
    return fixed, loose


_SPAN = "array<struct<kind: string, start: int, end: int>>"


def _finder(weights: np.ndarray) -> Callable:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ("kind", "start", "end")
        for batch in batches:
            found = [personal_spans(t, weights) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "standard": [[dict(zip(names, s)) for s in a] for a, _ in found],
                                "added": [[dict(zip(names, s)) for s in b] for _, b in found]})
    return find


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: (doc_id, standard, added), lists of spans (kind, start, end).

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Positions count code points,
    ends are exclusive.  Null and empty texts have no spans, repeated rows and rows without an id
    stay, and an empty table gives no rows.
    """
    return map_documents(docs.select("doc_id", "text"), _finder(train_span_classifier(docs)),
                         f"standard {_SPAN}, added {_SPAN}")


def redacted(text: str | None, weights: np.ndarray) -> str | None:
    """The text with every span replaced by its kind in brackets, until none is left."""
    while True:
        spans = sorted((s, e, k) for found in personal_spans(text, weights) for k, s, e in found)
        if not spans:
            return text
        parts, done = [], 0
        for start, end, kind in spans:
            if start >= done:
                parts += [text[done:start], f"[{kind}]"]
            done = max(done, end)
        text = "".join(parts) + text[done:]


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced by its kind, like ``[email]``; null texts stay null."""
    weights = train_span_classifier(docs)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redacted(t, weights), na_action="ignore")

    return docs.withColumn("text", clean("text"))


def _joined(spans: str):
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(parts, ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the standard forms, their digest, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    counts = [F.expr(f"cast(size(filter(standard, s -> s.kind = '{k}')) as long) as n_{k}") for k in KINDS]
    by_kind = F.expr("""transform(array_sort(transform(concat(standard, added), s -> struct(
        array_position(array('email', 'ip', 'card', 'phone'), s.kind) as rank, s.start as start, s as span))),
        x -> x.span)""")
    return (found.withColumn("every", by_kind)
            .select("doc_id", *counts, F.sha2(_joined("standard"), 256).alias("base_sha256"), _joined("every").alias("spans")))
