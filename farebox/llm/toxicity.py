"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon (whole words and word stems) and the weights are learned from
labelled documents.  A Levenshtein automaton for one edit runs over a trie of
the lexicon, so each word of a text is looked up in one walk.  Terms inside
quotation marks or after reporting words count apart from plain use, so that a
text which quotes abuse can score lower than one that utters it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import stored

# Labelled documents that the model is fitted on, at most; those with the smallest hashed ids are taken.
FIT_ROWS = 10_000
# A term enters the lexicon when it stands in this many toxic documents, this share of them, and few others.
MIN_TOXIC_DOCS = 5
MIN_PRECISION = 0.95
MIN_TOXIC_SHARE = 0.01
STEM_LENGTHS = (3, 4, 5, 6, 7)
# Shorter terms must be spelled exactly.
MIN_FUZZY_LENGTH = 5
# Words on either side of a term that are searched for signs of quotation.
CONTEXT = 6
# Words that a task remembers between texts.
KNOWN_WORDS = 200_000

WORD = re.compile(r"[^\W\d_]+|[\"“”„«»]")
# Words with the single digits and symbols that link them, as one of these may stand for a letter.
LINK = r"(?:[^\w\s\"“”„«»]|[\d_])"
LINKED = re.compile(rf"[^\W\d_]+(?:{LINK}[^\W\d_]+)*|[\"“”„«»]")
QUOTES = frozenset("\"“”„«»")
REPORTING = frozenset("said says saying called calls wrote writes word term quote quoted quotes means slur".split())
SIGNALS = ("exact", "misspelled", "stem", "quoted")
# Weights of SIGNALS and the constant before any label is seen: a plain insult counts, a quoted one hardly.
PRIOR_WEIGHTS = (4.0, 3.0, 4.0, 0.5, -3.0)


class FuzzyTrie:
    """Trie of a lexicon walked by a Levenshtein automaton that allows one edit.

    The two machines are combined on demand.  A combined state is the set of
    (trie node, edits so far) that the letters read can lead to; most words
    leave the lexicon after a few letters.
    """

    DEAD = -1

    def __init__(self, words: frozenset[str], stems: frozenset[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[str] = [""]
        # Nodes on the way to a word that is long enough to be matched with an edit.
        self.fuzzy: set[int] = {0}
        for stem in sorted(stems):
            self._add(stem, "stem")
        for word in sorted(words - stems):
            self._add(word, "word")
        self.numbers: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.found: list[tuple[bool, bool, bool]] = []
        self.start = self._number({(0, 0)})

    def _add(self, term: str, kind: str) -> None:
        node = 0
        for letter in term:
            if letter not in self.children[node]:
                self.children[node][letter] = len(self.children)
                self.children.append({})
                self.ends.append("")
            node = self.children[node][letter]
            if kind == "word" and len(term) >= MIN_FUZZY_LENGTH:
                self.fuzzy.add(node)
        self.ends[node] = kind

    def _fuzzy_children(self, node: int) -> list[int]:
        return [child for child in self.children[node].values() if child in self.fuzzy]

    def _number(self, states: set[tuple[int, int]]) -> int:
        """Number of a combined state, with the lexicon letters that the text may have left out."""
        states = frozenset(states | {(child, 1) for node, edits in states if not edits
                                     for child in self._fuzzy_children(node)})
        if not states:
            return self.DEAD
        if states not in self.numbers:
            self.numbers[states] = len(self.sets)
            self.sets.append(states)
            self.moves.append({})
            ends = {(self.ends[node], edits) for node, edits in states}
            self.found.append((("word", 0) in ends, any(node in self.fuzzy and edits and self.ends[node] == "word"
                                                        for node, edits in states), ("stem", 0) in ends))
        return self.numbers[states]

    def _move(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self.sets[state]:
            if (child := self.children[node].get(letter)) is not None and (not edits or child in self.fuzzy):
                after.add((child, edits))
            if not edits and node in self.fuzzy:
                after.add((node, 1))
                after.update((child, 1) for child in self._fuzzy_children(node))
        return self._number(after)

    def find(self, word: str) -> str:
        """``exact``, ``misspelled``, ``stem`` (the word begins with a stem) or an empty string."""
        state, stem, moves = self.start, False, self.moves
        for letter in word:
            if (after := moves[state].get(letter)) is None:
                after = moves[state][letter] = self._move(state, letter)
            if after == self.DEAD:
                return "stem" if stem else ""
            state = after
            stem = stem or self.found[state][2]
        exact, misspelled, _ = self.found[state]
        return "exact" if exact else "stem" if stem else "misspelled" if misspelled else ""


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon, and a weight for each of SIGNALS plus the constant."""

    words: frozenset[str]
    stems: frozenset[str]
    weights: tuple[float, ...]


def _is_quoted(words: list[str], at: int) -> bool:
    before, after = words[max(0, at - CONTEXT):at], words[at + 1:at + 1 + CONTEXT]
    return (not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(after)) or not REPORTING.isdisjoint(before)


def _find_linked(linked: str, trie: FuzzyTrie) -> list[tuple[str, str]]:
    """Words and what the trie finds for each.

    Two words that are no terms are one misspelled term when the trie finds
    them with the character between them.  One edit allows one such character.
    """
    found: list[tuple[str, str]] = []
    end = 0
    for match in WORD.finditer(linked):
        word, kind = match[0], trie.find(match[0])
        if found and not kind and not found[-1][1]:
            whole = found[-1][0] + linked[end:match.end()][:-len(word)] + word
            if trie.find(whole) == "misspelled":
                found.pop()
                word, kind = whole, "misspelled"
        found.append((word, kind))
        end = match.end()
    return found


def text_signals(text: str, trie: FuzzyTrie, known: dict[str, str | list[tuple[str, str]]]) -> tuple[int, ...]:
    """Counts of SIGNALS in a text.

    ``known`` remembers words between texts; linked words without any term are
    kept as an empty string.
    """
    tokens = LINKED.findall(text.lower())
    different = set(tokens)
    for token in different:
        if token not in known:
            if token.isalpha():
                known[token] = trie.find(token)
            else:
                found = _find_linked(token, trie)
                known[token] = found if any(kind for _, kind in found) else ""
    if not any(map(known.__getitem__, different)):
        return (0,) * len(SIGNALS)
    words: list[str] = []
    kinds: list[str] = []
    for token in tokens:
        kind = known[token]
        parts = kind if isinstance(kind, list) else [(token, kind)] if kind else [(word, "") for word in WORD.findall(token)]
        words += [word for word, _ in parts]
        kinds += [kind for _, kind in parts]
    counts: Counter = Counter()
    for at, kind in enumerate(kinds):
        if kind:
            counts["quoted" if _is_quoted(words, at) else kind] += 1
    return tuple(counts[signal] for signal in SIGNALS)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents of this task each word and stem occurs."""
    toxic: Counter = Counter()
    other: Counter = Counter()
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = {word for word in WORD.findall((text or "").lower()) if len(word) > 2}
            stems = {word[:n] + "*" for word in words for n in STEM_LENGTHS if len(word) > n}
            (toxic if label else other).update(words | stems)
    # What no toxic document of the task has still counts against terms of other tasks.
    terms = list(toxic.keys() | other.keys())
    yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([toxic[t] for t in terms], pa.int64()),
                                      pa.array([other[t] for t in terms], pa.int64())], ["term", "toxic", "other"])


def choose_terms(toxic_docs: dict[str, int]) -> tuple[frozenset[str], frozenset[str]]:
    """Words and stems of the lexicon, from terms (stems end in ``*``) and their toxic documents.

    A stem is worth more than its words when no single word explains it; the
    longest stem that still stands in nearly all of the same documents is taken.
    """
    best: Counter = Counter()
    longer: Counter = Counter()
    for term, n in toxic_docs.items():
        if term.endswith("*"):
            longer[term[:-2]] = max(longer[term[:-2]], n)
        else:
            for length in STEM_LENGTHS:
                best[term[:length]] = max(best[term[:length]], n)
    stems: set[str] = set()
    for stem, n in sorted((t[:-1], n) for t, n in toxic_docs.items() if t.endswith("*")):
        if n >= 1.5 * best[stem] and longer[stem] < 0.9 * n and not any(stem[:k] in stems for k in STEM_LENGTHS):
            stems.add(stem)
    words = {t for t in toxic_docs if not t.endswith("*") and not any(t[:k] in stems for k in STEM_LENGTHS)}
    return frozenset(words), frozenset(stems)


def _fit_weights(signals: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Logistic regression on log counts, held near PRIOR_WEIGHTS where the labels say little."""
    x = np.column_stack([np.log1p(signals), np.ones(len(signals))])
    prior = np.array(PRIOR_WEIGHTS)
    weights = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(prior)),
                               x.T @ (labels - p) - (weights - prior))
        weights += np.clip(step, -1, 1)
    return tuple(float(w) for w in weights)


def _signals(source: DataFrame, words: frozenset[str], stems: frozenset[str], carried: list[str]) -> DataFrame:
    """``carried`` columns and one column per signal; ``source`` has ``text`` last."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known = FuzzyTrie(words, stems), {}
        for batch in batches:
            rows = []
            for text in batch.column(len(carried)).to_pylist():
                if len(known) > KNOWN_WORDS:
                    known.clear()
                rows.append(text_signals(text or "", trie, known))
            columns = zip(*rows) if rows else [[]] * len(SIGNALS)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(carried)], *(pa.array(c, pa.int64()) for c in columns)],
                                             [*carried, *SIGNALS])

    kinds = [f"{c} {source.schema[c].dataType.simpleString()}" for c in carried]
    return source.select(*carried, "text").mapInArrow(counted, ", ".join([*kinds, *(f"{s} long" for s in SIGNALS)]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, text_column: str = "text", label_column: str = "toxic",
                 id_column: str = "doc_id", fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn the lexicon and the weights from at most ``fit_rows`` labelled documents.

    Rows without a label are left out.  A text that is labelled both ways
    counts as toxic.  Without any toxic document the lexicon
    is empty and every text gets the same low score.
    """
    drawn = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
             .select(F.col(id_column).alias("id"), (F.col(label_column) == 1).cast("int").alias("label"))
             .orderBy(F.xxhash64("id"), "id").limit(fit_rows))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The drawn ids are at most ``fit_rows``, so they can be sent to every executor.
    sample = stored(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
                    .join(F.broadcast(drawn), "id").groupBy("text").agg(F.max("label").alias("label")).repartition(tasks),
                    "toxicity-sample")
    toxic = sample.where("label = 1").count()
    precision = F.col("toxic") / (F.col("toxic") + F.col("other"))
    terms = (sample.mapInArrow(_terms, "term string, toxic long, other long").groupBy("term")
             .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
             .where((F.col("toxic") >= max(MIN_TOXIC_DOCS, MIN_TOXIC_SHARE * toxic)) & (precision >= MIN_PRECISION)))
    # A text has few terms and each stands in a hundredth of the toxic texts, so this list stays short.
    words, stems = choose_terms({r.term: r.toxic for r in terms.collect()})
    signals = np.array(_signals(sample.select("label", "text"), words, stems, ["label"]).collect(), float)
    signals = signals.reshape(-1, 1 + len(SIGNALS))
    return ToxicityModel(words, stems, _fit_weights(signals[:, 1:], signals[:, 0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, the counts of SIGNALS and ``score`` (0 to 1) of every document.

    Only the text is looked at.  NULL and empty texts get the score of a text
    without any term; repeated rows get equal scores.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    *weights, constant = model.weights
    total = sum((F.log1p(F.col(s).cast("double")) * w for s, w in zip(SIGNALS, weights)), F.lit(constant))
    return _signals(source, model.words, model.stems, ["doc_id"]).withColumn("score", 1 / (1 + F.exp(-total)))


def without_toxic(docs: DataFrame, model: ToxicityModel, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    at = docs.columns.index(text_column)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known = FuzzyTrie(model.words, model.stems), {}
        for batch in batches:
            if len(known) > KNOWN_WORDS:
                known.clear()
            signals = np.array([text_signals(text or "", trie, known) for text in batch.column(at).to_pylist()], float)
            total = np.log1p(signals.reshape(-1, len(SIGNALS))) @ model.weights[:-1] + model.weights[-1]
            yield batch.filter(pa.array(1 / (1 + np.exp(-total)) < threshold))

    return docs.mapInArrow(kept, docs.schema)
