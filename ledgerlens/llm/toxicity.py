"""Score texts for toxicity with a misspelling-tolerant lexicon and the context of each hit.

The lexicon is learned from labelled texts: words, or beginnings that words share, which occur
in toxic texts and hardly ever in others.  Its terms form a trie; intersecting the trie with
Levenshtein automata gives one automaton that reads a word and tells the nearest term within
the edits that the term's length allows.  States are made when a word first reaches them.

A hit's weight depends on its context window: other hits close by strengthen it, quotation
marks around it and words of reporting before it weaken it.  A logistic curve fitted to the
labelled texts turns a text's strongest windows into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED_TEXTS = 20_000  # bound on the labelled texts that the lexicon and the curve are fitted to
LEAST_TEXTS = 3  # texts that a term must occur in
LEAST_SHARE = 0.95  # share of toxic ones among them
SHORTEST, LONGEST = 4, 16
WORDS_KEPT = 100_000  # whose strength is remembered
WINDOW = 12  # words on each side of a hit
REPORTING = {"said", "says", "called", "wrote", "quote", "quoted", "quotes", "word", "term", "insult", "slur",
             "sagte", "schrieb", "dit", "écrit", "dijo", "escribió"}
QUOTES = "\"'`«»„“”‘’‹›"
WORD = re.compile(r"[^\W_][\w*@$]*")


def edits_allowed(term: str) -> int:
    return 0 if len(term) < 5 else 1 if len(term) < 10 else 2


@dataclass
class Lexicon:
    """Terms with a flag: whether any ending may follow."""

    terms: dict[str, bool]
    trie: list[dict[str, int]] = field(init=False)
    ends: dict[int, tuple[str, bool]] = field(init=False)

    def __post_init__(self) -> None:
        self.trie, self.ends = [{}], {}
        self.reach = [0]  # most edits that a term below a node allows
        for term, open_ended in self.terms.items():
            node, allowed = 0, edits_allowed(term)
            self.reach[0] = max(self.reach[0], allowed)
            for letter in term:
                if letter not in self.trie[node]:
                    self.trie[node][letter] = len(self.trie)
                    self.trie.append({})
                    self.reach.append(0)
                node = self.trie[node][letter]
                self.reach[node] = max(self.reach[node], allowed)
            self.ends[node] = (term, open_ended)
        self.alphabet = {letter for children in self.trie for letter in children}
        self.states: dict[frozenset, int] = {}
        self.sets: list[dict[int, int]] = []
        self.moves: list[dict[str, int]] = []
        self.found: list[tuple[float, float]] = []  # strength at the word's end, strength however it goes on
        self.start = self._state({0: 0})

    def _state(self, edits: dict[int, int]) -> int:
        """The number of the state that has reached these trie nodes with so many edits."""
        todo = list(edits)
        while todo:  # letters of a term may be missing from the word
            node = todo.pop()
            for child in self.trie[node].values():
                n = edits[node] + 1
                if n <= self.reach[child] and n < edits.get(child, 9):
                    edits[child] = n
                    todo.append(child)
        key = frozenset(edits.items())
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(edits)
            self.moves.append({})
            at_end = going_on = 0.0
            for node, n in edits.items():
                if node in self.ends:
                    term, open_ended = self.ends[node]
                    if n <= edits_allowed(term):
                        strength = 1 - n / len(term)
                        at_end = max(at_end, strength)
                        if open_ended and not n:
                            going_on = max(going_on, strength)
            self.found.append((at_end, going_on))
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        edits: dict[int, int] = {}
        for node, n in self.sets[state].items():
            if n + 1 <= self.reach[node]:
                edits[node] = min(edits.get(node, 9), n + 1)  # a letter too many
            for other, child in self.trie[node].items():
                cost = n + (other != letter)
                if cost <= self.reach[child]:
                    edits[child] = min(edits.get(child, 9), cost)
        self.moves[state][letter] = new = self._state(edits) if edits else -1
        return new

    def strength(self, word: str) -> float:
        """1 for a term, less for a misspelled one, 0 for any other word."""
        state, best = self.start, 0.0
        for letter in word:
            if letter not in self.alphabet:
                letter = "\0"  # all letters that no term has act alike
            move = self.moves[state].get(letter)
            state = self._move(state, letter) if move is None else move
            if state < 0:
                return best
            best = max(best, self.found[state][1])
        return max(best, self.found[state][0])


class Scorer:
    """Features of a text: its strongest window and the sum over all hits."""

    def __init__(self, terms: dict[str, bool]):
        self.lexicon = Lexicon(terms)
        self.known: dict[str, float] = {}

    def features(self, text: str) -> tuple[float, float]:
        text = text.lower()
        words = set(text.split())
        known, hits = self.known, False
        if len(known) > WORDS_KEPT:
            known.clear()
        for word in words:
            strength = known.get(word)
            if strength is None:
                strength = known[word] = max((self.lexicon.strength(w) for w in WORD.findall(word)), default=0.0)
            hits = hits or strength > 0
        return self._in_context(text) if hits else (0.0, 0.0)

    def _in_context(self, text: str) -> tuple[float, float]:
        found, words = [], []
        for number, match in enumerate(WORD.finditer(text)):
            words.append(match[0])
            strength = self.lexicon.strength(match[0])
            if strength:
                quoted = text[match.start() - 1:match.start()] in tuple(QUOTES) or text[match.end():match.end() + 1] in tuple(QUOTES)
                reported = not REPORTING.isdisjoint(words[-4:-1])
                found.append((number, strength * (0.3 if quoted else 1) * (0.5 if reported else 1)))
        strongest = first = 0
        window = 0.0
        for at, (number, weight) in enumerate(found):
            window += weight
            while found[first][0] < number - 2 * WINDOW:
                window -= found[first][1]
                first += 1
            strongest = max(strongest, window)
        return float(strongest), float(sum(weight for _, weight in found))


@dataclass
class ToxicityModel:
    terms: dict[str, bool]
    weights: tuple[float, float]


def _beginnings(texts: DataFrame, among: frozenset[str] | None = None) -> DataFrame:
    """Words and their beginnings: in how many texts they occur, and in how many as a word."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                texts_with, texts_with_word = Counter(), Counter()
                for text in batch["text"].iloc[at:at + 200]:
                    words = {w for w in WORD.findall(text.lower()) if len(w) >= SHORTEST}
                    terms = {w[:k] for w in words for k in range(SHORTEST, min(len(w), LONGEST) + 1)}
                    texts_with.update(terms if among is None else terms & among)
                    texts_with_word.update(words if among is None else words & among)
                yield pd.DataFrame([(t, n, texts_with_word[t]) for t, n in texts_with.items()],
                                   columns=["term", "texts", "as_word"])

    return (texts.select("text").mapInPandas(count, "term string, texts long, as_word long")
            .groupBy("term").agg(F.sum("texts").alias("texts"), F.sum("as_word").alias("as_word")))


def _terms(candidates: list[tuple[str, int, int]], least: int) -> dict[str, bool]:
    """The shortest pure beginnings, or whole words where one word makes up a beginning."""
    terms: dict[str, bool] = {}
    for term, texts, as_word in sorted(candidates):
        if not any(terms.get(term[:k]) for k in range(SHORTEST, len(term))):
            if as_word >= least:
                terms[term] = False
            elif texts >= 2 * least:
                terms[term] = True
    return terms


def _without_copies(texts: DataFrame) -> DataFrame:
    """One text of most groups of near copies, so that their words don't pass for typical ones.

    Near copies mostly agree in the smallest hash of their word triples; two hashes are tried.
    """
    words = F.split("text", r"\s+")
    triples = F.arrays_zip(words, F.slice(words, 2, 1 << 30), F.slice(words, 3, 1 << 30))
    for seed in (1, 2):
        smallest = F.array_min(F.transform(triples, lambda triple: F.xxhash64(triple, F.lit(seed))))
        texts = texts.withColumn("_least", F.coalesce(smallest, F.xxhash64("text"))).dropDuplicates(["_least"])
    return texts.drop("_least")


def train(labelled: DataFrame) -> ToxicityModel:
    """Learn from (text, toxic) rows; copies count once.  The caller bounds their number."""
    texts = _without_copies(labelled.where("text IS NOT NULL AND toxic IS NOT NULL").select(
        "text", F.col("toxic").cast("int").alias("toxic"))).persist()
    toxic, clean = texts.where("toxic = 1"), texts.where("toxic = 0")
    toxic_texts, clean_texts = toxic.count(), clean.count()
    # So rarely would a term that says nothing be in toxic texts only that few such terms get in.
    share = min(0.9, max(toxic_texts, 1) / max(toxic_texts + clean_texts, 1))
    least = max(LEAST_TEXTS, toxic_texts // 60, math.ceil(math.log(1e-4) / math.log(share)))
    frequent = {r["term"]: r for r in _beginnings(toxic).where(F.col("texts") >= least).collect()}
    elsewhere = {r["term"]: r["texts"] for r in _beginnings(clean, frozenset(frequent)).collect()}
    terms = _terms([(term, r["texts"], r["as_word"]) for term, r in frequent.items()
                    if r["texts"] >= LEAST_SHARE * (r["texts"] + elsewhere.get(term, 0))], least)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(terms)
        for batch in batches:
            rows = [scorer.features(text) for text in batch["text"]]
            yield pd.DataFrame(rows, columns=["strongest", "total"]).assign(toxic=batch["toxic"].to_numpy())

    rows = texts.mapInPandas(measure, "strongest double, total double, toxic int").toPandas()
    texts.unpersist()
    return ToxicityModel(terms, _logistic(rows[["strongest", "total"]].to_numpy(), rows["toxic"].to_numpy()))


def _chances(features: np.ndarray, weights: tuple[float, float]) -> np.ndarray:
    """The logistic curve over one measure, which grows with the strongest window and with the sum."""
    measure = np.log1p(features.reshape(-1, 2)).sum(axis=1)
    return 1 / (1 + np.exp(-np.clip(weights[0] + weights[1] * measure, -30, 30)))


def _logistic(features: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Weights by Newton's method with a pull to a middling curve; both labels weigh the same."""
    if not 0 < toxic.sum() < len(toxic):
        return -3.0, 3.0
    x = np.column_stack([np.ones(len(toxic)), np.log1p(features).sum(axis=1)])
    balance = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    weights = middling = np.array([-3.0, 3.0])

    def loss(w: np.ndarray) -> float:
        return float((balance * np.logaddexp(0, np.where(toxic == 1, -1, 1) * (x @ w))).sum() + 0.05 * ((w - middling) ** 2).sum())

    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (balance * (toxic - chance)) - 0.1 * (weights - middling)
        step = np.linalg.solve((x * (balance * chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(2), slope)
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights + step
    return float(weights[0]), float(weights[1])


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a ``toxicity`` from 0 to 1 for each text; null counts as empty."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model.terms)
        for texts in batches:
            yield pd.Series(_chances(np.array([scorer.features(t) for t in texts.fillna("")]), model.weights))

    return docs.withColumn("toxicity", F.pandas_udf(score, "double")("text"))


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_TEXTS) -> DataFrame:
    """(text, toxic) of at most ``limit`` labelled documents, those first by a hash of doc_id.

    The bound makes the labels small enough to be sent to the texts.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
