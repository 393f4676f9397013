"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon (whole words and word stems) is learnt from labelled documents and
kept in a trie. A Levenshtein automaton runs along the trie, so one pass over a
word finds every term within one edit; the joint automaton's states are made
when first met. Spellings that are ordinary words in clean documents are not
misspellings. Every find is then judged by the words around it: quotation
marks and reporting words speak for a quotation, words of address for abuse.
The evidence of a document is turned into a probability by isotonic regression.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.calibration import fit_calibration, holdout_fold
from tidepool.llm.fingerprints import unite
from tidepool.llm.words import append_columns, find_words, free_name, mix
from tidepool.session import materialize
from tidepool.sources.tables import read_table

#: The lexicon and the calibration are learnt from at most about this many labelled documents, picked by a hash of their ids.
MAX_LABELLED = 20_000
#: Terms shorter than this must be written exactly.
FUZZY_LENGTH = 5
#: Documents scored at or above this are rejected.
CUTOFF = 0.3
#: Hashes in a text's signature.
MINIMA = 16
#: Words looked at before and after a find.
WINDOW = 4

MISSPELLED, QUOTED, REPORTED, ADDRESSED = 0.5, 0.3, 0.5, 1.25
REPORTING = frozenset("said says saying called calling word words term quote quoted quotes wrote writes reads so-called".split())
ADDRESS = frozenset("you your you're youre yours u ur".split())
QUOTES = "\"“”„«»‹›‘’'`"


class Term(NamedTuple):
    """A lexicon entry: a whole word, or a stem that any ending may follow."""

    text: str
    stem: bool


class Matcher:
    """The Levenshtein automaton for one edit, intersected with the trie of a lexicon.

    A state is a set of pairs (trie node, edits so far). States and their steps
    are built when a text first needs them, and kept."""

    def __init__(self, terms: list[Term], ordinary: frozenset[str] = frozenset()):
        self.terms, self.ordinary = terms, ordinary
        self.children: list[dict[str, int]] = [{}]
        self.word: list[int] = [0]  # length of the whole word that ends at a node
        self.stem: list[bool] = [False]
        for term in terms:
            node = 0
            for c in term.text:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.word.append(0)
                    self.stem.append(False)
                node = self.children[node][c]
            if term.stem:
                self.stem[node] = True
            else:
                self.word[node] = len(term.text)
        self._ids: dict[frozenset, int] = {}
        self._sets: list[frozenset] = []
        self._steps: list[dict[str, int]] = []
        self._ends: list[float] = []
        self._stems: list[bool] = []
        self.start = self._state({(0, 0)})

    def _state(self, pairs: set[tuple[int, int]]) -> int:
        """The number of a state, after adding what skipping a letter of a term leads to; -1 if it is empty."""
        pairs = pairs | {(child, 1) for node, edits in pairs if not edits for child in self.children[node].values()}
        pairs = frozenset((node, edits) for node, edits in pairs if not edits or (node, 0) not in pairs)
        if not pairs:
            return -1
        if pairs not in self._ids:
            self._ids[pairs] = len(self._sets)
            self._sets.append(pairs)
            self._steps.append({})
            exact = any(self.word[node] and not edits for node, edits in pairs)
            near = any(self.word[node] >= FUZZY_LENGTH for node, _ in pairs)
            self._ends.append(1.0 if exact else MISSPELLED if near else 0.0)
            self._stems.append(any(self.stem[node] and not edits for node, edits in pairs))
        return self._ids[pairs]

    def _step(self, state: int, c: str) -> int:
        to: set[tuple[int, int]] = set()
        for node, edits in self._sets[state]:
            if c in self.children[node]:
                to.add((self.children[node][c], edits))
            if not edits:
                to.add((node, 1))  # a letter too many
                to |= {(child, 1) for child in self.children[node].values()}  # another letter
        self._steps[state][c] = found = self._state(to)
        return found

    def match(self, word: str) -> float:
        """1 for a term or a word that begins with a stem, ``MISSPELLED`` within one edit of a term, else 0."""
        state = self.start
        for c in word:
            if self._stems[state]:
                return 1.0
            steps = self._steps[state]
            state = steps[c] if c in steps else self._step(state, c)
            if state < 0:
                return 0.0
        if self._stems[state]:
            return 1.0
        found = self._ends[state]
        return 0.0 if found == MISSPELLED and word in self.ordinary else found


def bare(word: str) -> str:
    """The word in lower case without punctuation around it."""
    word = word.lower()
    if word.isalnum():
        return word
    first, last = 0, len(word)
    while first < last and not word[first].isalnum():
        first += 1
    while last > first and not word[last - 1].isalnum():
        last -= 1
    return word[first:last]


class Evidence:
    """Sums up what a matcher finds in texts. Words once looked up are remembered, up to a bound."""

    REMEMBERED = 200_000

    def __init__(self, terms: list[Term], ordinary: frozenset[str]):
        self.terms, self.ordinary = terms, ordinary
        self.matcher: Matcher | None = None

    def __getstate__(self):
        return {"terms": self.terms, "ordinary": self.ordinary, "matcher": None}

    def of(self, texts: pa.Array) -> np.ndarray:
        """The evidence of abuse in each whole text; 0 without any find."""
        if self.matcher is None:
            self.matcher, self.seen = Matcher(self.terms, self.ordinary), {}
        words = find_words(texts)
        total = np.zeros(len(texts))
        if not self.terms or not len(words.hashes):
            return total
        hashes, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.seen) > self.REMEMBERED:
            self.seen = {}
        found = np.zeros(len(hashes))
        for k, h in enumerate(hashes.tolist()):
            value = self.seen.get(h)
            if value is None:
                value = self.seen[h] = self.matcher.match(bare(words.text(first[k])))
            if value:
                found[k] = value
        each = found[back]
        owner = words.owners()
        bounds = np.concatenate(([0], np.cumsum(words.counts)))
        for i in np.flatnonzero(each).tolist():
            text = owner[i]
            near = range(max(bounds[text], i - WINDOW), min(bounds[text + 1], i + WINDOW + 1))
            total[text] += each[i] * context([words.text(k) for k in near], i - near[0])
        return total


def context(words: list[str], at: int) -> float:
    """How much the find at ``at`` counts among the words around it: less inside quotation
    marks or after a reporting word, more where someone is addressed."""
    opened = any(w[0] in QUOTES for w in words[:at + 1])
    closed = any(w.rstrip(".,;:!?")[-1:] in QUOTES and w.rstrip(".,;:!?") for w in words[at:])
    around = {bare(w) for k, w in enumerate(words) if k != at}
    factor = QUOTED if opened and closed else 1.0
    if around & REPORTING:
        factor *= REPORTED
    return factor * ADDRESSED if factor == 1.0 and around & ADDRESS else factor


def vocabulary(part: pa.RecordBatch) -> list[pa.Array]:
    """The distinct bare words of each text, and its signature: the smallest value of each of
    ``MINIMA`` hashes over its longer words, or over all words if none is longer."""
    words = find_words(part.column(part.schema.get_field_index("text")))
    _, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
    codes, names = pd.factorize(np.array([bare(words.text(i)) for i in first], dtype=object))
    size = max(len(names), 1)
    pairs = np.unique(words.owners() * size + (codes[back] if len(first) else codes))
    ends = np.searchsorted(pairs, np.arange(len(words.counts) + 1) * size).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(names, pa.string()).take(pa.array(pairs % size)))
    least = np.full((len(words.counts), MINIMA), np.iinfo(np.int64).max)
    filled = np.flatnonzero(words.counts)
    if len(filled):
        starts = (np.cumsum(words.counts) - words.counts)[filled]
        long = words.ends - words.starts > 5
        without = np.repeat(~np.logical_or.reduceat(long, starts), words.counts[filled])
        for k in range(MINIMA):
            drawn = (mix(words.hashes + np.uint64(k)) >> np.uint64(1)).astype(np.int64)
            least[filled, k] = np.minimum.reduceat(np.where(long | without, drawn, np.iinfo(np.int64).max), starts)
    minima = pa.ListArray.from_arrays(pa.array(np.arange(len(least) + 1, dtype=np.int32) * MINIMA), pa.array(least.ravel()))
    return [lists, minima]


def first_of_copies(minima: np.ndarray) -> np.ndarray:
    """For each signature the position of the first one of its group. Two belong together if at least half of
    their minima are equal, which is likely when they share two thirds of their words or more."""
    first = np.arange(len(minima))
    for k in range(MINIMA):
        order = np.argsort(minima[:, k], kind="stable")
        a, b = order[:-1], order[1:]
        near = (minima[a] == minima[b]).sum(axis=1) * 2 >= MINIMA
        unite(first, a[near], b[near])
    return first


class Model(NamedTuple):
    """A lexicon with its look-alikes among ordinary words, and calibration points."""

    terms: list[Term]
    ordinary: frozenset[str]
    at: np.ndarray
    probability: np.ndarray


def learn_terms(counts: DataFrame, toxic: int, clean: int) -> list[Term]:
    """Words and stems that toxic documents hold far more often than chance allows.

    ``counts`` has ``key``, ``stem``, ``toxic`` and ``clean`` (documents with that
    key). A Chernoff bound on the binomial tail, times the number of keys, limits
    the expected number of chance terms to one half, so the list stays short
    whatever the vocabulary. A stem gives way to a longer key that covers nine
    tenths of its documents; longer stems that a stem covers are dropped. The
    whole words under a stem stay, however few documents hold each, as only
    whole words are also found when misspelled."""
    if not toxic or not clean:
        return []
    base = toxic / (toxic + clean)
    tried = counts.where("toxic + clean >= 4")
    number = max(tried.count(), 1)
    n = F.col("toxic") + F.col("clean")
    share = F.col("toxic") / n
    surprise = n * (share * F.log(share / base) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0))
    found = tried.where((share >= max(0.8, base)) & (surprise > float(np.log(2 * number)))).collect()
    keys = {(r["key"], r["stem"]): r["toxic"] for r in found}
    specific = set()
    for (key, stem), seen in keys.items():
        longer = ((k, s) for k, s in keys if k.startswith(key) and (len(k) > len(key) or stem and not s))
        if not stem or not any(keys[k] >= 0.9 * seen for k in longer):
            specific.add((key, stem))
    stems = {k for k, s in specific if s}
    stems = sorted(k for k in stems if not any(k.startswith(x) and k != x for x in stems))
    covered = F.lit(False)
    for size in {len(k) for k in stems}:
        covered |= F.substring("key", 1, size).isin([k for k in stems if len(k) == size])
    forms = tried.where(~F.col("stem") & (share >= max(0.8, base)) & covered).select("key").collect() if stems else []
    whole = {k for k, s in specific if not s} | {r["key"] for r in forms}
    return sorted([Term(k, True) for k in stems] + [Term(k, False) for k in whole])


def fit(docs: DataFrame, labels: DataFrame, seed: int = 1) -> Model:
    """Learn lexicon and calibration from ``docs`` that ``labels`` (``doc_id``, ``label``; 1 for toxic) covers.

    Null labels are ignored; a document labelled both ways counts as toxic.
    Without toxic or clean labels the lexicon is empty."""
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    share = min(1.0, MAX_LABELLED / max(known.count(), 1))
    pick = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 20))
    chosen = known.where(pick < share * (1 << 20))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
    texts = materialize(append_columns(texts, "words array<string>, minima array<bigint>", vocabulary), "labelled")
    # Near copies repeat each other's words, which proves nothing, so one of each group counts for the lexicon.
    signatures = texts.select("doc_id", "label", F.xxhash64("text").alias("text"), "minima").toPandas()  # of the bounded sample
    signatures = signatures.sort_values(["doc_id", "text"], ignore_index=True)
    lone = []
    for _, own in signatures.groupby("label"):
        first = first_of_copies(np.stack(own["minima"].to_numpy()))
        lone += own[first == np.arange(len(own))][["doc_id", "text"]].drop_duplicates().to_numpy().tolist()
    lone = F.broadcast(docs.sparkSession.createDataFrame(lone, "lone_id long, lone_text long"))
    counted = texts.join(lone, (F.col("doc_id") == F.col("lone_id")) & (F.xxhash64("text") == F.col("lone_text")), "left_semi")
    sizes = {r["label"]: r["count"] for r in counted.groupBy("label").count().collect()}
    stems = F.flatten(F.transform(
        F.filter("words", lambda w: F.length(w) > 4), lambda w: F.array(F.substring(w, 1, 4), F.substring(w, 1, 5))
    ))
    keyed = counted.select(
        "label", F.explode(F.concat(F.transform("words", lambda w: F.concat(w, F.lit("$"))), F.array_distinct(stems))).alias("key")
    )
    hits = F.count(F.when(F.col("label") == 1, 1))
    counts = materialize(keyed.groupBy("key").agg(hits.alias("toxic"), (F.count(F.lit(1)) - hits).alias("clean")).select(
        F.rtrim(F.col("key"), F.lit("$")).alias("key"), (~F.endswith("key", F.lit("$"))).alias("stem"), "toxic", "clean"
    ).where("length(key) > 2"), "keys")
    terms = learn_terms(counts, sizes.get(1, 0), sum(n for k, n in sizes.items() if k != 1))
    matcher = Matcher(terms)

    @F.pandas_udf("boolean")
    def resembles(keys: pd.Series) -> pd.Series:
        return keys.map(lambda w: matcher.match(w) == MISSPELLED)

    # as many rows as there are words within one edit of a term
    ordinary = frozenset(r["key"] for r in counts.where("not stem and clean > 0").where(resembles("key")).select("key").collect())
    seen = evidence(texts, Evidence(terms, ordinary), ["label"])
    at, probability = fit_calibration(seen.withColumn("evidence", F.least("evidence", F.lit(4.0))), "evidence", "label", 0.0, 4.0)
    return Model(terms, ordinary, at, probability)


def evidence(docs: DataFrame, finder: Evidence, keep: list[str]) -> DataFrame:
    """The columns in ``keep`` and ``evidence``, the weight of what was found in each whole text."""
    return append_columns(docs, "evidence double", lambda part: [pa.array(finder.of(part.column(part.schema.get_field_index("text"))))], keep)


def score(docs: DataFrame, model: Model, keep: list[str], name: str = "toxicity") -> DataFrame:
    """The columns in ``keep`` and ``name``, the probability that a document is toxic. Null texts count as empty."""
    finder = Evidence(model.terms, model.ordinary)

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        found = finder.of(part.column(part.schema.get_field_index("text")))
        return [pa.array(np.interp(found, model.at, model.probability).clip(0, 1))]

    return append_columns(docs, f"{name} double", compute, keep)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the ids is never learnt from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = holdout_fold(F.col("doc_id"), 4, 2)
    model = fit(docs, read_table(spark, root, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return score(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= CUTOFF).cast("int").alias("predicted"),
    )


def keep_civil(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a model fitted on ``labels`` (``doc_id``, ``label``) does not reject, with all their columns."""
    name = free_name("toxicity", docs)
    return score(docs, fit(docs, labels), docs.columns, name).where(F.col(name) < CUTOFF).drop(name)
