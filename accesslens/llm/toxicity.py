"""Toxicity of documents from abusive terms and the words around them.

The lexicon is learned: whole words and word stems that labelled toxic
documents use and clean ones do not.  It is held as a trie, and a Levenshtein
automaton runs over it, so a misspelled term is found while most words leave
the automaton after a letter or two.  Each term found is scored in its context:
other terms nearby make it worse, quotation marks around it milder.  A logistic
model turns a document's context scores into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.annotate import annotate
from accesslens.llm.language_id import held_out
from accesslens.sources.tables import read_table
from accesslens.workspace import fresh_dir

# Labelled documents that the lexicon and the model learn from, per label.
ROWS_PER_LABEL = 3000
# A term must occur in this share of the toxic documents, and this many times
# more often in them than in clean ones.
LEAST_SHARE, LEAST_DOCUMENTS, LEAST_RATIO = 0.01, 5, 30
# Logarithm of that ratio from which a term has full weight.
CERTAIN_LOG_RATIO = 6.0
STEM_LETTERS = range(4, 9)
# Terms shorter than this must be spelled right.
FUZZY_LETTERS = 5
FUZZY_WEIGHT, QUOTED_WEIGHT, NEARBY_WEIGHT = 0.7, 0.4, 0.5
CONTEXT_WORDS = 10
THRESHOLD = 0.3

_WORD = re.compile(r"[^\W_]+")
# Quotations of any length within a line; marks pair up in order.
_QUOTED = re.compile(r'"[^"\n]+"|“[^“”\n]+”|«[^«»\n]+»|„[^„“”\n]+[“”]')
# Words whose scores are remembered by a task.
_REMEMBERED = 500_000


class Lexicon:
    """Weighted terms, found within one edit (a letter changed, added, left out
    or swapped with the next).  A term ending in ``*`` is a stem, which must be
    spelled right.  ``exceptions`` are proper words that only resemble a term.

    The automaton's states are sets of (trie node, edits, letter owed by a
    swap); they are built when a word first reaches them."""

    def __init__(self, terms: dict[str, float], exceptions: set[str] = frozenset()):
        self.children: list[dict[str, int]] = [{}]
        self.words: dict[int, tuple[int, float]] = {}
        self.stems: dict[int, float] = {}
        for term, weight in terms.items():
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            if term.endswith("*"):
                self.stems[node] = weight
            else:
                self.words[node] = (len(term), weight)
        self.exceptions = exceptions
        self.states = {frozenset({(0, 0, "")}): 0}
        self.members = [frozenset({(0, 0, "")})]
        self.steps: list[dict[str, int]] = [{}]
        self.found = [(0.0, 0.0)]
        self.remembered: dict[str, float] = {}

    def _next(self, state: int, letter: str) -> int:
        """The state after one more letter; -1 when no term can follow."""
        reached = set()
        for node, edits, owed in self.members[state]:
            below = self.children[node]
            if owed:
                after = self.children[below[letter]].get(owed) if letter in below else None
                if after is not None:
                    reached.add((after, 1, ""))
                continue
            if letter in below:
                reached.add((below[letter], edits, ""))
            if edits == 0:
                reached.add((node, 1, ""))
                for other, child in below.items():
                    if other != letter:
                        reached.add((child, 1, ""))
                        if letter in self.children[child]:
                            reached |= {(self.children[child][letter], 1, ""), (node, 1, letter)}
        reached = frozenset(reached)
        if not reached:
            return -1
        if reached not in self.states:
            self.states[reached] = len(self.members)
            self.members.append(reached)
            self.steps.append({})
            self.found.append(self._weights(reached))
        return self.states[reached]

    def _weights(self, members: frozenset) -> tuple[float, float]:
        """Weight of a word that ends here, and of a stem that does."""
        word = stem = 0.0
        for node, edits, owed in members:
            if not owed:
                stem = max(stem, self.stems.get(node, 0.0) if edits == 0 else 0.0)
                length, weight = self.words.get(node, (0, 0.0))
                word = max(word, weight if edits == 0 else FUZZY_WEIGHT * weight * (length >= FUZZY_LETTERS))
                if edits == 0 and node:  # the last letter left out
                    for child in self.children[node].values():
                        length, weight = self.words.get(child, (0, 0.0))
                        word = max(word, FUZZY_WEIGHT * weight * (length >= FUZZY_LETTERS))
        return word, stem

    def weight(self, word: str) -> float:
        """How strongly ``word`` speaks for abuse; 0 for most words."""
        known = self.remembered.get(word)
        if known is None:
            if len(self.remembered) >= _REMEMBERED:
                self.remembered.clear()
            known = self.remembered[word] = 0.0 if word in self.exceptions else self._walk(word)
        return known

    def _walk(self, word: str) -> float:
        state, stem = 0, 0.0
        for letter in word:
            steps = self.steps[state]
            if letter not in steps:
                steps[letter] = self._next(state, letter)
            state = steps[letter]
            if state < 0:
                return stem
            stem = max(stem, self.found[state][1])
        return max(stem, self.found[state][0])


def context_features(text: str, lexicon: Lexicon) -> list[float]:
    """The worst context score of a text, the logarithm of their sum, and their
    sum per hundred words; zeros for a text without terms."""
    text = text.lower()
    words = _WORD.findall(text)
    abusive = {word for word in set(words) if lexicon.weight(word)}
    if not abusive:
        return [0.0, 0.0, 0.0]
    quotes = iter([match.span() for match in _QUOTED.finditer(text)])
    quote, hits = next(quotes, None), []
    for place, match in enumerate(_WORD.finditer(text)):
        if match[0] in abusive:
            while quote and quote[1] <= match.start():
                quote = next(quotes, None)
            quoted = quote is not None and quote[0] < match.start()
            hits.append((place, lexicon.weight(match[0]) * (QUOTED_WEIGHT if quoted else 1.0)))
    places, weights = np.array(hits).T
    before = np.searchsorted(places, places - CONTEXT_WORDS)
    after = np.searchsorted(places, places + CONTEXT_WORDS, "right")
    sums = np.concatenate([[0.0], np.cumsum(weights)])
    scores = weights * (1 + NEARBY_WEIGHT * np.minimum(sums[after] - sums[before] - weights, 2.0))
    return [float(scores.max()), float(np.log1p(scores.sum())), float(min(100 * scores.sum() / len(words), 20.0))]


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(term, toxic and clean documents with it); stems end in ``*``."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = set(_WORD.findall(text.lower()))
            stems = {word[:size] + "*" for word in words for size in STEM_LETTERS if len(word) > size}
            counts[toxic].update(words | stems)
        terms = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), pa.array([counts[1][t] for t in terms], pa.int64()),
             pa.array([counts[0][t] for t in terms], pa.int64())], ["term", "toxic", "clean"]
        )


def _chosen(telling: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Weights of the terms to keep of (toxic documents, weight) by term.

    A stem stands for its words only if no single word makes up half of it, and
    the shortest such stem stands for the longer ones."""
    words = {term: count for term, (count, _) in telling.items() if not term.endswith("*")}
    stems = {
        stem[:-1] for stem, (count, _) in telling.items() if stem.endswith("*")
        and 2 * max([0, *(words[word] for word in words if word.startswith(stem[:-1]))]) < count
    }
    covered = lambda term: any(term[:size] in stems for size in STEM_LETTERS if size < len(term))
    kept = [stem + "*" for stem in stems if not covered(stem)] + [word for word in words if not covered(word)]
    return {term: telling[term][1] for term in sorted(kept)}


def _fit(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a ridge-regularised logistic regression, by Newton steps."""
    features = np.column_stack([np.ones(len(features)), features])
    weights, ridge = np.zeros(features.shape[1]), np.diag([1e-3, *[0.1] * (features.shape[1] - 1)])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (toxic - chance) - ridge @ weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + ridge
        weights += np.linalg.solve(curve, slope)
    return weights


class ToxicityModel:
    """A lexicon and the weights of its context scores."""

    def __init__(self, terms: dict[str, float], exceptions: set[str], weights: np.ndarray):
        self.terms, self.exceptions, self.weights = terms, exceptions, weights

    def lexicon(self) -> Lexicon:
        return Lexicon(self.terms, self.exceptions)


def learn(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """A model learned from (doc_id, toxic) ``labels`` of ``documents``.

    At most ``ROWS_PER_LABEL`` ids per label, picked by a hash, are looked up;
    copies of a text count once, so that they do not make its every word a term.  Labels without an id or a value are ignored.  Without
    labels of both kinds every text scores 0."""
    spark = documents.sparkSession
    known = (
        labels.select(F.col(id).alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
        .where("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    few = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(ROWS_PER_LABEL) for label in (0, 1)]
    picked = few[0].unionByName(few[1])
    given = documents.select(F.col(id).alias("doc_id"), F.col(text).alias("text")).where("text is not null")
    # The picked ids are few by their limit, so they go to the texts.
    sample = given.join(F.broadcast(picked), "doc_id").select("text", "toxic")
    sample = sample.dropDuplicates()
    path = fresh_dir(spark, "toxicity-sample")
    sample.write.parquet(path)
    sample = spark.read.schema(sample.schema).parquet(path)

    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, set(), np.array([-9.0, 0.0, 0.0, 0.0]))
    counts = sample.mapInArrow(_term_counts, "term string, toxic bigint, clean bigint")
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share = lambda label, more: (F.col(label) + more) / sizes[int(label == "toxic")]
    weight = F.least(F.log(share("toxic", 0.5) / share("clean", 0.5)) / CERTAIN_LOG_RATIO, F.lit(1.0))
    telling = counts.where(
        (share("toxic", 0) >= LEAST_SHARE) & (F.col("toxic") >= LEAST_DOCUMENTS)
        & (share("toxic", 0) >= LEAST_RATIO * share("clean", 0))
    )
    terms = _chosen({row.term: (row.toxic, row.weight) for row in telling.withColumn("weight", weight).collect()})

    # Words of clean documents that only look like a term.
    lexicon = Lexicon(terms)
    resembles = F.col("clean") > 0
    words = annotate(
        counts.where(resembles & ~F.col("term").endswith("*")).select("term"), "weight", "double",
        lambda column: pa.array([lexicon.weight(word) for word in column.to_pylist()], pa.float64()), F.col("term"),
    )
    exceptions = {row.term for row in words.where("weight > 0").collect()} - set(terms)

    untrained = ToxicityModel(terms, exceptions, np.zeros(4))
    rows = _with_features(sample, untrained, "features").select("toxic", "features").collect()
    rows.sort()  # sums of doubles depend on their order
    weights = _fit(np.array([row.features for row in rows]), np.array([row.toxic for row in rows]))
    return ToxicityModel(terms, exceptions, weights)


def _with_features(frame: DataFrame, model: ToxicityModel, name: str, text: str = "text") -> DataFrame:
    built: list[Lexicon] = []

    def compute(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(model.lexicon())
        return pa.array([context_features(value or "", built[0]) for value in texts.to_pylist()], pa.list_(pa.float64()))

    return annotate(frame, name, "array<double>", compute, F.col(text))


def toxicity(documents: DataFrame, model: ToxicityModel, name: str = "toxicity", text: str = "text") -> DataFrame:
    """``documents`` with a column ``name``: the probability, from 0 to 1, that
    the text is toxic.  Null and empty texts get that of a text without
    abusive terms."""
    scored = _with_features(documents.drop(name), model, name, text)
    bias, *weights = [float(weight) for weight in model.weights]
    total = F.lit(bias)
    for place, weight in enumerate(weights):
        total += F.col(name)[place] * weight
    return scored.withColumn(name, 1 / (1 + F.exp(-total)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from three quarters of the labels."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = learn(documents, read_table(spark, folder, "labels").where(~held_out()))
    return toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
