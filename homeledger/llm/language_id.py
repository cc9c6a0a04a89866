"""Language identification by a bidirectional gated recurrent network over bytes, in numpy.

Two small recurrent networks read the UTF-8 bytes of a text, one in each direction. From both
states every byte gets a probability for each language, and a text's probabilities are the mean
over its bytes. The network is trained by backpropagation through time. Gates and states use
piecewise linear forms of the logistic function and the hyperbolic tangent.

Whole texts are read, cut into windows of fixed length that are all advanced together, so the
arrays stay small whatever the length of a text.

Edge cases: null texts and texts without a letter are ``und`` with score 0; without training rows
all texts are; ties go to the language that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.llm.rows import id_and_text, slices_by_bytes, utf8_buffer
from homeledger.llm.sampling import fit_in_tasks, training_sample
from homeledger.session import ship_python_code

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 500
STATE = 8
WINDOW = 64
LANES = 8192
STEPS = 500
BATCH_WINDOWS = 256
READ_BYTES = 1 << 22
MIN_SCORE = 0.35
_LETTER = regex.compile(r"\p{L}")


@dataclass
class Direction:
    """One direction's weights: what each byte adds to the gates, and what the state adds."""

    byte_in: np.ndarray
    state_in: np.ndarray

    def read(self, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """States after each byte of ``windows`` (time, lanes); ``keep`` takes what training needs."""
        steps, lanes = windows.shape
        states = np.empty((steps, lanes, STATE), np.float32)
        state = np.zeros((lanes, STATE), np.float32)
        for t in range(steps):
            new = self.byte_in[windows[t]]
            old = state @ self.state_in
            gates = new[:, : 2 * STATE]
            gates += old[:, : 2 * STATE]
            np.clip(gates, 0.0, 1.0, out=gates)
            stay, use = gates[:, :STATE], gates[:, STATE:]
            fresh = new[:, 2 * STATE :]
            own = old[:, 2 * STATE :]
            fresh += use * own
            np.clip(fresh, -1.0, 1.0, out=fresh)
            if keep is not None:
                keep[t] = (state, stay, use, own, fresh)
            state = np.add(fresh, stay * (state - fresh), out=states[t])
        return states

    def learn(self, windows: np.ndarray, keep: dict, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both weights from the slopes of the loss by each state."""
        byte_slope, state_slope = np.zeros_like(self.byte_in), np.zeros_like(self.state_in)
        back = np.zeros(slopes.shape[1:], np.float32)
        for t in reversed(range(len(windows))):
            state, stay, use, own, fresh = keep[t]
            back = back + slopes[t]
            d_fresh = back * (1 - stay) * (np.abs(fresh) < 1)
            d_stay = back * (state - fresh) * ((stay > 0) & (stay < 1))
            d_use = d_fresh * own * ((use > 0) & (use < 1))
            d_old = np.hstack([d_stay, d_use, d_fresh * use])
            np.add.at(byte_slope, windows[t], np.hstack([d_stay, d_use, d_fresh]))
            state_slope += state.T @ d_old
            back = back * stay + d_old @ self.state_in.T
        return byte_slope, state_slope


@dataclass
class ByteNetwork:
    """Both directions and the layer that labels each byte."""

    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray
    offset: np.ndarray

    @classmethod
    def start(cls, languages: list[str], random: np.random.Generator) -> ByteNetwork:
        def direction() -> Direction:
            byte_in = random.normal(0, 0.3, (256, 3 * STATE)).astype(np.float32)
            byte_in[:, : 2 * STATE] += 0.5
            return Direction(byte_in, random.normal(0, 0.2, (STATE, 3 * STATE)).astype(np.float32))

        output = random.normal(0, 0.3, (2 * STATE, len(languages))).astype(np.float32)
        return cls(languages, direction(), direction(), output, np.zeros(len(languages), np.float32))

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Probabilities (time, lanes, languages) of every byte."""
        ahead = self.forward.read(windows)
        behind = self.backward.read(windows[::-1])[::-1]
        return _softmax(ahead @ self.output[:STATE] + behind @ self.output[STATE:] + self.offset)

    def document_probabilities(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """(texts, languages): the mean over each text's bytes, zero for empty texts."""
        lengths = np.diff(bounds)
        count = -(-lengths // WINDOW)
        owner = np.repeat(np.arange(len(lengths)), count)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        starts = bounds[owner] + WINDOW * place
        sizes = np.minimum(bounds[owner + 1] - starts, WINDOW)
        sums = np.zeros((len(lengths), len(self.languages)))
        padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
        steps = np.arange(WINDOW)[:, None]
        for at in range(0, len(owner), LANES):
            part = slice(at, at + LANES)
            outside = steps >= sizes[part]
            windows = padded[starts[part] + steps]
            windows[outside] = 0
            found = self.label(windows)
            found[outside] = 0
            np.add.at(sums, owner[part], found.sum(axis=0))
        return sums / np.maximum(lengths, 1)[:, None]


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=-1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=-1, keepdims=True)
    return x


def train(texts: list[str], languages: list[str], steps: int = STEPS) -> ByteNetwork:
    """Fit on random windows of the texts, as many of each language; the same rows give the same weights."""
    random = np.random.default_rng(11)
    names = sorted(set(languages))
    network = ByteNetwork.start(names, random)
    buffers = [b"\0".join(t.encode() for t, x in zip(texts, languages) if x == name) for name in names]
    # A zero byte stands for what lies outside a text, here and in the last window of a text.
    buffers = [np.frombuffer(b + bytes(WINDOW + 1), np.uint8) for b in buffers]
    weights = [network.forward.byte_in, network.forward.state_in, network.backward.byte_in, network.backward.state_in, network.output, network.offset]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    truth = np.arange(BATCH_WINDOWS) % len(names)
    for step in range(1, steps + 1):
        at = [int(random.integers(0, len(buffers[i]) - WINDOW)) for i in truth]
        windows = np.stack([buffers[i][a : a + WINDOW] for i, a in zip(truth, at)], axis=1)
        size = np.where(random.random(BATCH_WINDOWS) < 0.3, random.integers(3, WINDOW, BATCH_WINDOWS), WINDOW)
        windows = np.where(np.arange(WINDOW)[:, None] < size, windows, 0)
        slopes = _gradients(network, windows, truth)
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(weights, slopes, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return network


def _gradients(network: ByteNetwork, windows: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
    keep_ahead, keep_behind = {}, {}
    ahead = network.forward.read(windows, keep_ahead)
    behind = network.backward.read(windows[::-1], keep_behind)[::-1]
    wrong = _softmax(ahead @ network.output[:STATE] + behind @ network.output[STATE:] + network.offset)
    wrong[:, np.arange(len(truth)), truth] -= 1
    wrong *= (windows > 0)[:, :, None] / np.float32(max((windows > 0).sum(), 1))
    states = np.concatenate([ahead, behind], axis=2)
    output = np.einsum("tls,tlk->sk", states, wrong)
    back = wrong @ network.output.T
    return [
        *network.forward.learn(windows, keep_ahead, back[:, :, :STATE]),
        *network.backward.learn(windows[::-1], keep_behind, back[::-1, :, STATE:]),
        output,
        wrong.sum(axis=(0, 1)),
    ]


def train_on_languages(known: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork | None:
    """Fit on ``known`` (doc_id, text, lang): at most ``per_language`` rows of each language.

    None if no row has a language and a letter.
    """

    def fit(sample: pa.Table, _: int) -> dict:
        network = vars(train(sample.column("text").to_pylist(), sample.column("lang").to_pylist()))
        return {k: vars(v) if isinstance(v, Direction) else v for k, v in network.items()}

    usable = known.where("lang IS NOT NULL").where(F.col("text").rlike(r"\p{L}"))
    fitted = fit_in_tasks(training_sample(usable, ["lang"], per_language), fit)
    if not fitted:
        return None
    return ByteNetwork(**{k: Direction(**v) if isinstance(v, dict) else v for k, v in fitted[0].items()})


def predict(network: ByteNetwork, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(language, score) of each text of a string column."""
    texts = texts.fill_null("")
    found = network.document_probabilities(*utf8_buffer(texts))
    lettered = np.array([_LETTER.search(t) is not None for t in texts.to_pylist()], bool)
    names = np.array(network.languages, object)[found.argmax(axis=1)]
    return np.where(lettered, names, UNDETERMINED), np.where(lettered, found.max(axis=1), 0.0)


def identify_language(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for every row; ``score`` is the language's pooled probability."""
    narrow = id_and_text(docs, id_col, text_col)
    if network is None:
        return narrow.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_bytes(batches, "text", READ_BYTES):
            names, scores = predict(shared.value, batch.column("text"))
            columns = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    ship_python_code()
    return narrow.mapInArrow(run, "doc_id long, lang_pred string, score double")


def drop_undetermined(
    docs: DataFrame, network: ByteNetwork | None, text_col: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """``docs`` without rows that are in no known language; columns are unchanged.

    Those are texts without a letter, and texts whose best language scores below ``min_score``.
    """
    if network is None:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_bytes(batches, text_col, READ_BYTES):
            names, scores = predict(shared.value, batch.column(text_col))
            yield batch.filter(pa.array((names != UNDETERMINED) & (scores >= min_score)))

    ship_python_code()
    return docs.mapInArrow(run, docs.schema)
