"""Language of documents from their bytes.

A gated recurrent network reads the UTF-8 bytes of a text in both directions,
gives every byte a probability per language, and a document the mean over its
bytes.  The network is trained with numpy by backpropagation through time on a
bounded number of labelled rows; every text is then scored whole, in windows
that run through the network side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.llm.annotate import annotate
from accesslens.llm.words import slices, texts_of
from accesslens.sources.tables import read_table

UNDETERMINED = "und"
# Bytes that the network reads before it starts afresh.
WINDOW_BYTES = 64
HIDDEN = 12
# Labelled rows per language that train the network, and the characters taken
# from each, at a place that differs from row to row.
ROWS_PER_LANGUAGE = 1000
TRAINING_CHARS = 256
TRAINING_STEPS, BATCH_WINDOWS, LEARNING_RATE = 250, 256, 0.01
# Windows scored side by side.
_LANES = 2048


@dataclass
class Direction:
    """One reading direction: gate inputs per byte (update, reset, candidate),
    recurrent weights and output weights."""

    bytes: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray

    def step(self, values: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """(next state, update gate, reset gate, candidate, its recurrent part)."""
        size = state.shape[1]
        given, back = np.take(self.bytes, values, axis=0), state @ self.recurrent
        gates = np.tanh((given[:, :2 * size] + back[:, :2 * size]) * np.float32(0.5))
        gates = gates * np.float32(0.5) + np.float32(0.5)
        update, reset, inner = gates[:, :size], gates[:, size:], back[:, 2 * size:]
        candidate = np.tanh(given[:, 2 * size:] + reset * inner)
        return candidate + update * (state - candidate), update, reset, candidate, inner


@dataclass
class ByteNetwork:
    """Both directions, the output bias and the languages it tells apart."""

    forward: Direction
    backward: Direction
    bias: np.ndarray
    languages: list[str]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """(position, window, language) for byte windows (position, window)."""
        scores = np.zeros((*windows.shape, len(self.languages)), np.float32) + self.bias
        for way, order in ((self.forward, range(len(windows))), (self.backward, reversed(range(len(windows))))):
            state = np.zeros((windows.shape[1], len(way.recurrent)), np.float32)
            for at in order:
                state = way.step(windows[at], state)[0]
                scores[at] += state @ way.output
        # States lie within -1 and 1, so scores stay far from overflowing.
        np.exp(scores, out=scores)
        return scores / (scores @ np.ones((len(self.languages), 1), np.float32))


def byte_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of all texts (position, window), which positions hold text, and
    the text of each window."""
    counts = np.array([-(-len(text) // WINDOW_BYTES) for text in texts], np.int64)
    data = np.frombuffer(b"".join(text.ljust(n * WINDOW_BYTES, b"\0") for text, n in zip(texts, counts)), np.uint8)
    owner = np.repeat(np.arange(len(texts)), counts)
    first = np.cumsum(counts) - counts
    lengths = np.array([len(text) for text in texts], np.int64)
    left = lengths[owner] - (np.arange(len(owner)) - first[owner]) * WINDOW_BYTES
    windows = np.ascontiguousarray(data.reshape(-1, WINDOW_BYTES).T)
    return windows, np.arange(WINDOW_BYTES)[:, None] < left, owner


def train(texts: list[bytes], labels: list[str], seed: int = 7) -> ByteNetwork:
    """A network fitted to labelled texts, every language weighing the same."""
    languages = sorted(set(labels))
    pick = np.random.default_rng(seed)
    count, size = len(languages), HIDDEN

    def start(rows: int, columns: int) -> np.ndarray:
        return pick.normal(0, 1 / np.sqrt(size), (rows, columns)).astype(np.float32)

    ways = [Direction(start(256, 3 * size), start(size, 3 * size), start(size, count)) for _ in range(2)]
    network = ByteNetwork(ways[0], ways[1], np.zeros(count, np.float32), languages)
    windows, present, owner = byte_windows(texts)
    truth = np.array([languages.index(label) for label in labels])[owner]
    if count < 2 or not len(owner):
        return network
    chance = (1 / np.bincount(truth, minlength=count))[truth]
    parameters = [part for way in ways for part in (way.bytes, way.recurrent, way.output)] + [network.bias]
    means = [np.zeros_like(part) for part in parameters]
    squares = [np.zeros_like(part) for part in parameters]
    for step in range(1, TRAINING_STEPS + 1):
        chosen = pick.choice(len(owner), BATCH_WINDOWS, p=chance / chance.sum())
        gradients = _backpropagate(network, windows[:, chosen], present[:, chosen], truth[chosen])
        rate = LEARNING_RATE * (1 - step / (TRAINING_STEPS + 1))
        for part, gradient, mean, square in zip(parameters, gradients, means, squares):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            part -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return network


def _backpropagate(
    network: ByteNetwork, windows: np.ndarray, present: np.ndarray, truth: np.ndarray
) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all positions that hold text."""
    errors = network.probabilities(windows)
    errors[:, np.arange(len(truth)), truth] -= 1
    errors *= (present / present.sum())[:, :, None].astype(np.float32)
    gradients = []
    for way, order in ((network.forward, range(len(windows))), (network.backward, range(len(windows) - 1, -1, -1))):
        size = len(way.recurrent)
        state, steps = np.zeros((windows.shape[1], size), np.float32), []
        for at in order:
            following, *gates = way.step(windows[at], state)
            steps.append((at, state, following, *gates))
            state = following
        recurrent, output = np.zeros_like(way.recurrent), np.zeros_like(way.output)
        given = np.zeros((*windows.shape, 3 * size), np.float32)
        carried = np.zeros_like(state)
        for at, state, following, update, reset, candidate, inner in reversed(steps):
            output += following.T @ errors[at]
            carried = carried + errors[at] @ way.output.T
            inward = carried * (1 - update) * (1 - candidate**2)
            gates = given[at]
            gates[:, :size] = carried * (state - candidate) * update * (1 - update)
            gates[:, size:2 * size] = inward * inner * reset * (1 - reset)
            gates[:, 2 * size:] = inward
            back = np.concatenate([gates[:, :2 * size], inward * reset], axis=1)
            recurrent += state.T @ back
            carried = carried * update + back @ way.recurrent.T
        flat, order_by_byte = given.reshape(-1, 3 * size), np.argsort(windows, axis=None, kind="stable")
        seen, first = np.unique(windows.ravel()[order_by_byte], return_index=True)
        table = np.zeros_like(way.bytes)
        table[seen] = np.add.reduceat(flat[order_by_byte], first, axis=0)
        gradients += [table, recurrent, output]
    return [*gradients, errors.sum(axis=(0, 1))]


def predict(network: ByteNetwork, texts: list[bytes]) -> np.ndarray:
    """Mean probability of each language over the bytes of each text."""
    pooled = np.zeros((len(texts), len(network.languages)))
    for first, last in slices(texts):
        windows, present, owner = byte_windows(texts[first:last])
        for at in range(0, len(owner), _LANES):
            lanes = slice(at, at + _LANES)
            summed = (network.probabilities(windows[:, lanes]) * present[:, lanes, None]).sum(axis=0)
            np.add.at(pooled, owner[lanes] + first, summed)
    return pooled / np.maximum([[len(text)] for text in texts], 1)


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang") -> ByteNetwork | None:
    """A network trained on rows of ``labelled``; None without any.

    At most ``ROWS_PER_LANGUAGE`` rows of each language, picked by a hash of
    their text, give ``TRAINING_CHARS`` characters each."""
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("order")
    )
    room = F.greatest(F.length("text") - TRAINING_CHARS, F.lit(1))
    piece = F.substring("text", F.pmod("order", room).cast("int") + 1, F.lit(TRAINING_CHARS))
    ranked = rows.select("lang", "order", piece.alias("piece")).withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("order", "piece"))
    )
    sample = ranked.where(F.col("place") <= ROWS_PER_LANGUAGE).orderBy("lang", "place").collect()
    return train([row.piece.encode() for row in sample], [row.lang for row in sample]) if sample else None


def predict_language(
    documents: DataFrame, network: ByteNetwork | None, name: str = "language", text: str = "text"
) -> DataFrame:
    """``documents`` with a column ``name``: the predicted language and its
    mean probability over the text.  A null text, or one without a letter, is
    ``und`` with score 0, as is every text when there is no network."""
    kind = "struct<lang: string, score: double>"
    fields = pa.struct([("lang", pa.string()), ("score", pa.float64())])
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def compute(texts: pa.Array) -> pa.Array:
        trained, values = shared.value, texts_of(texts)
        if trained is None:
            return pa.array([{"lang": UNDETERMINED, "score": 0.0}] * len(values), fields)
        pooled = predict(trained, values)
        best = pooled.argmax(axis=1)
        return pa.array(
            [
                {"lang": trained.languages[at], "score": float(min(row[at], 1.0))} if value
                else {"lang": UNDETERMINED, "score": 0.0}
                for value, at, row in zip(values, best, pooled)
            ],
            fields,
        )

    lettered: Column = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    return annotate(documents.drop(name), name, kind, compute, lettered)


def held_out(id: str = "doc_id") -> Column:
    """The quarter of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labels."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    network = learn(documents.where(F.col("doc_id").isNotNull() & ~held_out()))
    found = predict_language(documents, network)
    return found.select(
        "doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score")
    )
