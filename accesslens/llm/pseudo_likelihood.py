"""Scoring documents by how well their words fit between their neighbours.

A small network sees two words on either side of a masked one and predicts it.
A document's score is its pseudo-log-likelihood: the sum, over all its words, of
the log-probability of each given the words around it.

The vocabulary comes from counts over the whole corpus and grows with it.  Words
too rare for a number of their own are predicted in groups, and each gets its
share of the group's uses, so every word has a probability of its own.  The
network, too, learns from the whole corpus: every partition trains a copy on all
of its words, and the copies are averaged, weighted by their words, in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from accesslens.llm.annotate import annotate
from accesslens.llm.words import NON_SPACE, Words, slices, texts_of
from accesslens.sources.tables import read_table
from accesslens.workspace import fresh_dir

# Words are predicted digit by digit, in this base.  Two digits tell the most
# frequent words apart; the others fall into groups and take further digits.
BASE = 32
FREQUENT = 768
GROUPS = BASE * BASE - FREQUENT
# A word has a number of its own from sqrt(words of the corpus) / RARITY uses on,
# so the vocabulary grows with the corpus and still fits every task.
RARITY = 100
# Words seen on each side of the masked one.
SIDE = 2
EMBEDDING, HIDDEN = 12, 24
BATCH_WORDS, LEARNING_RATE = 4096, 0.02
# Weights that a row holds while copies are averaged; divides every row length.
LINE = 4

Network = dict[str, np.ndarray]


class Vocabulary:
    """Numbers of words and their digits.

    ``words`` holds the hashes of the words with a number of their own, most
    frequent first, and ``uses`` their counts.  All other words share the
    ``GROUPS`` numbers after them by hash; ``rest`` counts the uses of each.
    """

    def __init__(self, words: np.ndarray, uses: np.ndarray, rest: np.ndarray):
        self.size = len(words)
        self.places = np.argsort(words)
        self.sorted = words[self.places]
        # The place in a group: 0 for the words without a number of their own.
        self.last_place = -(-max(self.size - FREQUENT, 0) // GROUPS)
        self.digits = 2
        while BASE ** (self.digits - 2) <= self.last_place:
            self.digits += 1
        self.nodes = 1 + BASE + GROUPS * sum(self._prefixes(left) for left in range(self.digits - 2))
        self.edge = self.size + GROUPS
        uses, known = np.concatenate([uses, rest]).astype(float), np.zeros(self.nodes * BASE)
        for rows, nodes, digits in self.steps(np.arange(self.edge)):
            known += np.bincount(nodes * BASE + digits, uses[rows], len(known))
        with np.errstate(divide="ignore"):
            # Digits by their use in the corpus, which the network then corrects.
            self.prior = np.log(known).astype(np.float32).reshape(-1, BASE)
            self.group_uses = np.log(rest.astype(float))

    def _prefixes(self, left: int) -> int:
        return self.last_place // BASE ** (left + 1) + 1

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        shared = self.size + (hashes & (GROUPS - 1))
        if not self.size:
            return shared
        place = np.minimum(np.searchsorted(self.sorted, hashes), self.size - 1)
        return np.where(self.sorted[place] == hashes, self.places[place], shared)

    def steps(self, numbers: np.ndarray) -> Iterator[tuple[np.ndarray | slice, np.ndarray, np.ndarray]]:
        """For every digit: the rows that have it, the node that their earlier
        digits lead to, and the digit."""
        shared, beyond = numbers >= self.size, numbers - FREQUENT
        group = np.where(shared, numbers - self.size, beyond % GROUPS)
        place = np.where(shared, 0, beyond // GROUPS + 1)
        grouped = shared | (beyond >= 0)
        top = np.where(grouped, FREQUENT + group, numbers)
        yield slice(None), np.zeros_like(top), top // BASE
        yield slice(None), 1 + top // BASE, top % BASE
        rows, node = np.flatnonzero(grouped), 1 + BASE
        group, place = group[rows], place[rows]
        for left in reversed(range(self.digits - 2)):
            yield rows, node + group * self._prefixes(left) + place // BASE ** (left + 1), place // BASE**left % BASE
            node += GROUPS * self._prefixes(left)

    def shapes(self) -> dict[str, tuple[int, int]]:
        return {
            "embedding": (self.edge + 1, EMBEDDING),
            "hidden": (2 * SIDE * EMBEDDING + 1, HIDDEN),
            # What the earlier digits add to the hidden layer.
            "known": (self.nodes, HIDDEN),
            "digits": (self.digits * (HIDDEN + 1), BASE),
        }


def network_of(flat: np.ndarray, vocabulary: Vocabulary) -> Network:
    """The weight matrices that one vector holds."""
    shapes = vocabulary.shapes()
    ends = np.cumsum([0] + [rows * width for rows, width in shapes.values()])
    return {name: flat[start:end].reshape(shapes[name]) for name, start, end in zip(shapes, ends, ends[1:])}


def initial_weights(vocabulary: Vocabulary, seed: int = 11) -> np.ndarray:
    pick = np.random.default_rng(seed)
    return np.concatenate([
        pick.standard_normal(shape, np.float32).ravel() * np.float32(0.5 if name == "embedding" else 1 / np.sqrt(shape[0]))
        for name, shape in vocabulary.shapes().items()
    ])


def neighbours(numbers: np.ndarray, first: np.ndarray, edge: int) -> np.ndarray:
    """(word, neighbour) numbers around every word, with an edge mark beyond the
    ends of its text."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    padded = np.full(len(numbers) + 2 * SIDE * len(first), edge, np.int64)
    places = np.arange(len(numbers)) + SIDE * (owner + 1)
    padded[places] = numbers
    steps = [step for step in range(-SIDE, SIDE + 1) if step]
    return padded[places[:, None] + steps]


def _with_one(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values, np.ones((len(values), 1), np.float32)], axis=1)


def _log_chances(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores) @ np.ones((scores.shape[1], 1), np.float32))


def _hidden(network: Network, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    seen = _with_one(network["embedding"][around].reshape(len(around), -1))
    return seen, np.tanh(seen @ network["hidden"])


def _digits(network: Network, vocabulary: Vocabulary, hidden: np.ndarray, numbers: np.ndarray):
    """Every digit's rows, nodes, value, layer, weights and log-probabilities."""
    weights = network["digits"].reshape(-1, HIDDEN + 1, BASE)
    for part, (rows, nodes, digits) in zip(weights, vocabulary.steps(numbers)):
        informed = _with_one(np.tanh(hidden[rows] + network["known"][nodes]))
        yield rows, nodes, digits, informed, part, _log_chances(informed @ part + vocabulary.prior[nodes])


def log_probabilities(
    network: Network, vocabulary: Vocabulary, around: np.ndarray, numbers: np.ndarray
) -> np.ndarray:
    """Log-probability of each number given its neighbours."""
    found = np.zeros(len(numbers))
    for at in range(0, len(numbers), BATCH_WORDS):
        part, sums = numbers[at:at + BATCH_WORDS], found[at:at + BATCH_WORDS]
        _, hidden = _hidden(network, around[at:at + BATCH_WORDS])
        for rows, _, digits, _, _, chances in _digits(network, vocabulary, hidden, part):
            sums[rows] += chances[np.arange(len(digits)), digits]
    return found


def _summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``rows`` and the sums of their ``values`` vectors."""
    rows, places = np.unique(rows, return_inverse=True)
    width = values.shape[1]
    places = (places[:, None] * width + np.arange(width)).ravel()
    return rows, np.bincount(places, values.ravel(), len(rows) * width).reshape(-1, width)


def gradients(
    network: Network, vocabulary: Vocabulary, around: np.ndarray, numbers: np.ndarray
) -> dict[str, tuple[np.ndarray | slice, np.ndarray]]:
    """Gradients of the mean negative log-probability, each as the rows of the
    matrix that it touches and their slopes."""
    seen, hidden = _hidden(network, around)
    outer, reached, inner, heads = np.zeros_like(hidden), [], [], []
    for rows, nodes, digits, informed, part, chances in _digits(network, vocabulary, hidden, numbers):
        missed = np.exp(chances)
        missed[np.arange(len(digits)), digits] -= 1
        missed /= len(numbers)
        heads.append(informed.T @ missed)
        below = (missed @ part[:-1].T) * (1 - informed[:, :-1] ** 2)
        outer[rows] += below
        reached.append(nodes)
        inner.append(below)
    outer *= 1 - hidden**2
    return {
        "embedding": _summed(around.ravel(), (outer @ network["hidden"][:-1].T).reshape(-1, EMBEDDING)),
        "hidden": (slice(None), seen.T @ outer),
        "known": _summed(np.concatenate(reached), np.concatenate(inner)),
        "digits": (slice(None), np.concatenate(heads)),
    }


class Trainer:
    """Trains one copy of the network, batch by batch (Adam).  A batch updates
    only the rows it touches, so its cost does not grow with the vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.flat = vocabulary, initial_weights(vocabulary)
        self.squares = np.zeros_like(self.flat)
        self.network, self.mean, self.square = (
            network_of(flat, vocabulary) for flat in (self.flat, np.zeros_like(self.flat), self.squares)
        )
        self.steps = self.words = 0

    def learn(self, around: np.ndarray, numbers: np.ndarray) -> None:
        order = np.random.default_rng(self.steps).permutation(len(numbers))
        for at in range(0, len(order), BATCH_WORDS):
            chosen = order[at:at + BATCH_WORDS]
            self.steps += 1
            rate = LEARNING_RATE * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps) / np.sqrt(1 + self.steps / 200)
            for name, (rows, slope) in gradients(self.network, self.vocabulary, around[chosen], numbers[chosen]).items():
                slope = slope.astype(np.float32)
                mean, square = self.mean[name][rows], self.square[name][rows]
                mean = mean + np.float32(0.1) * (slope - mean)
                square = square + np.float32(0.01) * (slope * slope - square)
                self.mean[name][rows], self.square[name][rows] = mean, square
                self.network[name][rows] -= np.float32(rate) * mean / (np.sqrt(square) + np.float32(1e-6))
        self.words += len(numbers)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and weights of the lines that training changed."""
        changed = np.flatnonzero(self.squares.reshape(-1, LINE).any(axis=1))
        return changed, self.flat.reshape(-1, LINE)[changed]


def word_uses(texts: DataFrame) -> DataFrame:
    """(word, uses): the hash of every word of the column ``text``, and its count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = texts_of(batch.column(0))
            for first, last in slices(values):
                words, counts = np.unique(Words(values[first:last], NON_SPACE).hashes().view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "uses"])

    return texts.select("text").mapInArrow(count, "word bigint, uses bigint").groupBy("word").agg(F.sum("uses").alias("uses"))


def vocabulary_of(uses: DataFrame) -> Vocabulary:
    """The vocabulary of a corpus with these counts."""
    least = max(2.0, (uses.agg(F.sum("uses")).first()[0] or 0) ** 0.5 / RARITY)
    own = uses.where(F.col("uses") >= least).toArrow()
    words, counts = (own.column(name).to_numpy() for name in ("word", "uses"))
    order = np.lexsort((words, -counts))
    rest = np.zeros(GROUPS, np.int64)
    group = F.col("word").bitwiseAND(GROUPS - 1).alias("group")
    for row in uses.where(F.col("uses") < least).groupBy(group).agg(F.sum("uses").alias("uses")).collect():
        rest[row.group] = row.uses
    return Vocabulary(words[order], counts[order], rest)


def train(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Weights averaged over the copies that all partitions train; each weight
    over the copies that met a word it belongs to."""
    names = [f"weight{at}" for at in range(LINE)]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(vocabulary)
        for batch in batches:
            values = texts_of(batch.column(0))
            for first, last in slices(values):
                words = Words(values[first:last], NON_SPACE)
                numbers = vocabulary.numbers(words.hashes().view(np.int64))
                trainer.learn(neighbours(numbers, words.first, vocabulary.edge), numbers)
        if trainer.words:
            lines, weights = trainer.lines()
            columns = [pa.array(lines), pa.array(np.full(len(lines), trainer.words)), *map(pa.array, weights.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["line", "words", *names])

    kinds = ", ".join(f"{name} float" for name in names)
    copies = texts.select("text").mapInArrow(fit, f"line bigint, words bigint, {kinds}")
    means = [(F.sum(F.col(name) * F.col("words").cast("double")) / F.sum("words")).cast("float").alias(name) for name in names]
    found = copies.groupBy("line").agg(*means).toArrow()
    weights = initial_weights(vocabulary)
    weights.reshape(-1, LINE)[found.column("line").to_numpy()] = np.stack([found.column(name).to_numpy() for name in names], axis=1)
    return weights


def _rare_word_uses(texts: DataFrame, uses: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(row_a, row_b, rare): for every row of ``texts`` the summed logarithm of
    the uses of its words without a number of their own.  None of them is
    frequent, so no key of the join is large."""

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = texts_of(batch.column(2))
            for first, last in slices(values):
                words = Words(values[first:last], NON_SPACE)
                hashes = words.hashes().view(np.int64)
                rare = np.flatnonzero(vocabulary.numbers(hashes) >= vocabulary.size)
                owner = np.repeat(np.arange(last - first), np.diff(words.first))[rare]
                keys = [batch.column(at).slice(first, last - first).take(pa.array(owner)) for at in (0, 1)]
                together = np.bincount(owner, minlength=last - first)[owner]
                yield pa.RecordBatch.from_arrays(
                    [*keys, pa.array(hashes[rare]), pa.array(together)], ["row_a", "row_b", "word", "together"]
                )

    found = texts.mapInArrow(occurrences, "row_a bigint, row_b bigint, word bigint, together bigint")
    # A row that occurs several times brings its words as often.
    copies = F.count("*") / F.first("together")
    return found.join(uses, "word").groupBy("row_a", "row_b").agg((F.sum(F.log("uses")) / copies).alias("rare"))


def score_documents(documents: DataFrame, name: str = "fit", text: str = "text") -> DataFrame:
    """``documents`` with a column ``name``: the number of words, the summed
    log-probability of each given its neighbours, and its mean.

    The model is trained on the same documents.  Null and wordless texts have
    no words, a sum of 0 and no mean."""
    spark = documents.sparkSession
    texts = documents.select(F.col(text).alias("text")).where("text is not null")
    counted = fresh_dir(spark, "word-uses")
    word_uses(texts).write.parquet(counted)
    uses = spark.read.schema("word bigint, uses bigint").parquet(counted)
    vocabulary = vocabulary_of(uses)
    weights = train(texts, vocabulary)
    kind = pa.struct([("n_words", pa.int64()), ("log_likelihood", pa.float64())])

    def compute(column: pa.Array) -> pa.Array:
        sizes, totals, values, network = [], [], texts_of(column), network_of(weights, vocabulary)
        for first, last in slices(values):
            words = Words(values[first:last], NON_SPACE)
            numbers = vocabulary.numbers(words.hashes().view(np.int64))
            chances = log_probabilities(network, vocabulary, neighbours(numbers, words.first, vocabulary.edge), numbers)
            rare = np.flatnonzero(numbers >= vocabulary.size)
            chances[rare] -= vocabulary.group_uses[numbers[rare] - vocabulary.size]
            sums = np.concatenate([[0.0], np.cumsum(chances)])[words.first]
            sizes.append(np.diff(words.first))
            totals.append(np.diff(sums))
        columns = [np.concatenate(parts) if parts else np.zeros(0) for parts in (sizes, totals)]
        return pa.StructArray.from_arrays([pa.array(part, field.type) for part, field in zip(columns, kind)], fields=list(kind))

    # Rows are known by their values: equal rows have equal scores.
    told = [F.col(text), *(F.col(f"`{field.name}`") for field in documents.schema if isinstance(field.dataType, AtomicType))]
    rows = [F.xxhash64(F.lit(seed), *told).alias(key) for seed, key in enumerate(("row_a", "row_b"))]
    rare = _rare_word_uses(documents.select(*rows, F.col(text).alias("text")).where("text is not null"), uses, vocabulary)
    others = documents.drop(name)
    keyed = documents.select(*(F.col(f"`{column}`") for column in others.columns), *(key.alias(f"_{at}") for at, key in enumerate(rows)))
    scored = annotate(keyed, "_fit", "struct<n_words: bigint, log_likelihood: double>", compute, F.col(text))
    joined = scored.join(rare, (F.col("_0") == F.col("row_a")) & (F.col("_1") == F.col("row_b")), "left")
    size, total = F.col("_fit.n_words"), F.col("_fit.log_likelihood") + F.coalesce("rare", F.lit(0.0))
    fit = F.struct(size.alias("n_words"), total.alias("log_likelihood"), F.when(size > 0, total / size).alias("per_word"))
    return joined.select(*(scored[f"`{column}`"] for column in others.columns), fit.alias(name))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the words of every document fit the language of the corpus."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_documents(documents).select("doc_id", "fit.n_words", "fit.log_likelihood", "fit.per_word")
