"""Find secrets in texts: known formats by pattern, unknown ones by their letter statistics.

Two character Markov models are trained from labelled stretches of the whole corpus: values
that the patterns mark as secrets show how random strings run on from character to character,
shorter tokens of all texts how ordinary words and identifiers do.  An unmarked token is a secret when the
random model explains it better by at least ``THRESHOLD`` nats per character.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERNS = {
    "assign": re.compile(r"(?ai)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "hex": re.compile(r"([0-9a-f]{16,})"),
}
LEAST = {"assign": 12, "access": 18, "hex": 16}
KINDS = (*PATTERNS, "random")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
LONG_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")  # may be a secret, so it doesn't teach what is ordinary
THRESHOLD = 1.0
ANY_CHARACTER = 0.05  # share of ordinary transitions that may lead anywhere
SYMBOLS = string.ascii_letters + string.digits + "+/_=-."
_N = len(SYMBOLS) + 1  # 0 stands for any other character
_CODES = np.zeros(256, dtype=np.int64)
_CODES[[ord(c) for c in SYMBOLS]] = np.arange(1, _N)

Span = tuple[int, int, int]  # start, number of the kind, end


def known_spans(text: str) -> tuple[list[Span], list[str]]:
    """Spans of the known formats by start, and the secret values in them."""
    spans, values = [], []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in pattern.finditer(text):
            if len(match[1]) >= LEAST[kind]:
                spans.append((match.start(), number, match.end()))
                values.append(match[1])
    return sorted(spans), values


def _transitions(text: str) -> np.ndarray:
    codes = _CODES[np.frombuffer(text.encode(), dtype=np.uint8)]
    return np.bincount(codes[:-1] * _N + codes[1:], minlength=_N * _N)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros((2, _N * _N), dtype=np.int64)
    for batch in batches:
        texts = batch["text"].fillna("")
        for at in range(0, len(texts), 500):
            some = texts.iloc[at:at + 500].tolist()
            counts[1] += _transitions("\n".join(v for text in some for v in known_spans(text)[1]))
            counts[0] += _transitions(LONG_TOKEN.sub("\n", "\n".join(some)))
    label, pair = np.nonzero(counts)
    yield pd.DataFrame({"secret": label, "pair": pair, "n": counts[label, pair]})


def train(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio (random over ordinary) of every character transition.

    Counts cover all texts; the driver receives one number per transition and label.  Rare
    transitions lean on the frequency of the second character in ordinary text, and on equal
    frequencies in random strings, so that a corpus without secrets gives models, too.  In
    ordinary text any character may follow now and then, so that an identifier isn't taken for
    random because of a few transitions that the corpus lacks, such as those around underscores.
    """
    counts = np.zeros((2, _N * _N))
    found = docs.select("text").mapInPandas(_count, "secret int, pair int, n long")
    for row in found.groupBy("secret", "pair").agg(F.sum("n").alias("n")).collect():
        counts[row["secret"], row["pair"]] = row["n"]
    counts = counts.reshape(2, _N, _N)[:, 1:, 1:]
    single = counts[0].sum(axis=0) + 0.01
    weight = 1 + counts[1].sum(axis=1, keepdims=True)  # as much as all examples of secrets
    prior = np.stack([np.broadcast_to(10 * single / single.sum(), counts[0].shape),
                      np.broadcast_to(weight / len(single), counts[1].shape)])
    chances = (counts + prior) / (counts + prior).sum(axis=2, keepdims=True)
    ordinary = (1 - ANY_CHARACTER) * chances[0] + ANY_CHARACTER / len(single)
    return np.log(chances[1]) - np.log(ordinary)


def likely_random(token: str, ratios: np.ndarray) -> bool:
    codes = _CODES[np.frombuffer(token.encode(), dtype=np.uint8)] - 1
    return float(ratios[codes[:-1], codes[1:]].mean()) >= THRESHOLD


def secret_spans(text: str, ratios: np.ndarray) -> list[Span]:
    """Known spans and, where they leave room, tokens that the models take for random."""
    spans, _ = known_spans(text)
    added = [(m.start(), len(PATTERNS), m.end()) for m in CANDIDATE.finditer(text)
             if likely_random(m[0], ratios) and not any(a < m.end() and m.start() < b for a, _, b in spans)]
    return sorted(spans + added)


def with_spans(docs: DataFrame, schema: str, row: Callable[[str, list[Span]], tuple]) -> DataFrame:
    """Scan every text of (doc_id, text); ``row`` makes the columns after doc_id from text and spans."""
    ratios = train(docs)
    names = [part.split()[0] for part in schema.split(", ")]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [row(text, secret_spans(text, ratios)) for text in batch["text"].fillna("")]
            out = pd.DataFrame(found, columns=names, index=batch.index)
            out.insert(0, "doc_id", batch["doc_id"])
            yield out

    columns = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return columns.mapInPandas(scan, f"doc_id string, {schema}").withColumn("doc_id", F.col("doc_id").cast("long"))


def _texts(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document its secrets: counts of the known kinds, their spans and all spans.

    Spans read kind:start:end in code points, end exclusive.  Null text is empty: no spans.
    Repeated rows and rows without doc_id come back as they are given.
    """
    def row(text: str, spans: list[Span]) -> tuple:
        known = [span for span in spans if span[1] < len(PATTERNS)]
        kinds = [span[1] for span in known]
        return (*(kinds.count(k) for k in range(len(PATTERNS))), _texts(known), _texts(spans))

    return with_spans(docs, "n_assign long, n_access long, n_hex long, known_spans string, spans string", row)


def redacted(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with every secret in ``text`` replaced by a mark.

    Texts without secrets, null ones among them, stay as they are.
    """
    ratios = train(docs)

    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: redacted(t, secret_spans(t, ratios)), na_action="ignore")

    return docs.withColumn("text", F.pandas_udf(clean, "string")("text"))
