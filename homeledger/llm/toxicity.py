"""Toxicity scores of texts by a convolutional network over hashed words, trained in numpy.

A word is read in four forms, the whole word and its first bytes, so that unseen forms of a known
stem are near it. Each form has two numbers, counted over all labelled texts: how much likelier it
is in toxic ones, and how common it is. Filters over one, two and three words run along the text,
each keeps its maximum, and a linear layer turns the maxima into log odds.

Training reads every labelled text, of any length. Word counts are summed by Spark. The filters
learn in rounds: each task improves them on its own rows, and their mean starts the next round. A
text is always read with counts it had no share in, so that its own label does not help it. The
decision threshold of each language is set on the scores all its labelled texts get that way. It is
subtracted from the log odds, so a score of 0.5 is the threshold in every language. At scoring time
the language is guessed from the same hashed words; nothing but the text is read.

Edge cases: null and empty texts, and texts without words, get the score of a text in which no
filter fires; without training rows of both classes every score is 0. Texts of any length are
read whole, in parts that overlap by the widest filter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.llm.rows import id_and_text, slices_by_bytes, utf8_buffer
from homeledger.session import ship_python_code

BUCKETS = 1 << 18
PREFIX_BYTES = (4, 5, 6)
WORD_BYTES = 24
FORMS = 1 + len(PREFIX_BYTES)
DEPTH = 2 * FORMS
FILTERS = 8
WIDTHS = (1, 2, 3)
ROUNDS = 3
MOST_PASSES = 4
PASS_TEXTS = 1 << 14
STEP_TEXTS = 64
TASK_TEXTS = 2048
COUNT_TASK_TEXTS = 3 * TASK_TEXTS
COUNT_PARTS = 5
SCORE_STEPS = 64
PRODUCT_ROWS = 4096
PART_BYTES = 1 << 20
SLICE_BYTES = 4 * PART_BYTES
_GAP = WIDTHS[-1] - 1

_LETTER = np.zeros(256, bool)
_LETTER[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz") + list(range(0x80, 0x100))] = True


def _lower(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z and the capitals of the Latin-1 block in lower case."""
    capital = (data >= 65) & (data <= 90)
    capital[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    return data + capital.astype(np.uint8) * np.uint8(32)


def _short_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words with those over ``WORD_BYTES`` cut into several, between two characters.

    So scripts without spaces, hashes and long compounds are read whole.
    """
    step = WORD_BYTES - 3
    lengths = ends - starts
    pieces = np.where(lengths > WORD_BYTES, -(-lengths // step), 1)
    if (pieces == 1).all():
        return starts, ends
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    cuts = np.repeat(starts, pieces) + step * number
    for _ in range(3):
        cuts -= (number > 0) & (data[cuts] & 0xC0 == 0x80)
    return cuts, np.where(np.r_[number[1:] == 0, True], np.repeat(ends, pieces), np.r_[cuts[1:], 0])


def word_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets (words, 4) of all texts in a UTF-8 buffer, and the bounds of each text's words."""
    data = _lower(data) if len(data) else data
    inside = _LETTER[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] |= inside[cuts]
    stops[cuts - 1] |= inside[cuts - 1]
    starts, ends = _short_words(data, np.flatnonzero(begins), np.flatnonzero(stops) + 1)
    lengths = ends - starts
    state = np.full(len(starts), 2166136261, np.uint32)
    features = np.empty((len(starts), 1 + len(PREFIX_BYTES)), np.uint32)
    words = np.arange(len(starts))
    for i in range(lengths.max(initial=0)):
        words = words[lengths[words] > i]
        state[words] = (state[words] ^ data[starts[words] + i]) * np.uint32(16777619)
        if i + 1 in PREFIX_BYTES:
            features[:, 1 + PREFIX_BYTES.index(i + 1)] = state
    for at, size in enumerate(PREFIX_BYTES):
        short = lengths < size
        features[short, 1 + at] = state[short]
    features[:, 0] = state
    salted = (features + np.arange(features.shape[1], dtype=np.uint32)) * np.uint32(2654435769)
    return (salted >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int32), np.searchsorted(starts, bounds)


@dataclass
class TextNetwork:
    """Weights of the network. ``forms`` holds two numbers per bucket, ``languages`` log odds of each language."""

    forms: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    offset: float
    languages: np.ndarray
    thresholds: np.ndarray

    def layout(self, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(word vectors with empty rows behind each text, first row of each text)."""
        counts = np.diff(bounds)
        first = bounds[:-1] + _GAP * np.arange(len(counts))
        rows = np.arange(len(features)) + np.repeat(_GAP * np.arange(len(counts)), counts)
        vectors = np.zeros((len(features) + _GAP * len(counts), DEPTH), np.float32)
        vectors[rows] = np.take(self.forms, features, axis=0).reshape(len(features), DEPTH)
        return vectors, first

    def responses(self, vectors: np.ndarray) -> np.ndarray:
        """Output of every filter for the words up to each row."""
        out = np.empty((len(vectors), len(WIDTHS) * FILTERS), np.float32)
        for at, weights in enumerate(self.filters):
            own = out[:, at * FILTERS : (at + 1) * FILTERS]
            own[:] = _product(vectors, weights[0])
            for back in range(1, len(weights)):
                own[back:] += _product(vectors[:-back], weights[back])
        return out

    def pooled(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        vectors, first = self.layout(features, bounds)
        return np.maximum.reduceat(self.responses(vectors), first, axis=0)

    def best_windows(self, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(the maximum of each filter in each text, the vectors of the words where it has it, last word first)."""
        vectors, first = self.layout(features, bounds)
        responses = self.responses(vectors)
        ends = np.r_[first[1:], len(vectors)]
        by_filter = np.ascontiguousarray(responses.T)
        where = np.stack([a + by_filter[:, a:b].argmax(axis=1) for a, b in zip(first, ends)])
        rows = where[:, :, None] - np.arange(WIDTHS[-1])
        inside = rows >= first[:, None, None]
        return responses[where, np.arange(where.shape[1])], vectors[np.maximum(rows, 0)] * inside[..., None]

    def log_odds(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.bias, 0) @ self.output + self.offset

    def language_evidence(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(features) + 1, self.languages.shape[1]))
        np.cumsum(self.languages[features[:, 1]], axis=0, out=sums[1:])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The score of each text in a UTF-8 buffer."""
        cuts, owner = _parts(data, bounds)
        best = np.full((len(bounds) - 1, len(WIDTHS) * FILTERS), -np.inf, np.float32)
        evidence = np.zeros((len(bounds) - 1, self.languages.shape[1]))
        for (start, stop), text in zip(cuts, owner):
            own = bounds[text] if isinstance(text, slice) else np.array([start, stop])
            features, words = word_features(data[start:stop], own - start)
            rows = slice(text.start, text.stop - 1) if isinstance(text, slice) else slice(text, text + 1)
            np.maximum(best[rows], self.pooled(features, words), out=best[rows])
            evidence[rows] += self.language_evidence(features, words)
        shifted = self.log_odds(best) - self.thresholds[evidence.argmax(axis=1)]
        return 1 / (1 + np.exp(-np.clip(shifted, -30, 30).astype(np.float64)))


def _product(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The matrix product in blocks so small that it is not split over threads, which costs more than it saves."""
    out = np.empty((len(rows), weights.shape[1]), np.float32)
    for at in range(0, len(rows), PRODUCT_ROWS):
        np.matmul(rows[at : at + PRODUCT_ROWS], weights, out=out[at : at + PRODUCT_ROWS])
    return out


def _parts(data: np.ndarray, bounds: np.ndarray) -> tuple[list[tuple[int, int]], list]:
    """Byte ranges to read at once: groups of texts, or overlapping parts of a single long text."""
    ranges, owners, text = [], [], 0
    while text < len(bounds) - 1:
        last = int(np.searchsorted(bounds, bounds[text] + PART_BYTES, side="right")) - 1
        if last > text:
            ranges.append((int(bounds[text]), int(bounds[last])))
            owners.append(slice(text, last + 1))
            text = last
            continue
        start, end = int(bounds[text]), int(bounds[text + 1])
        while start < end:
            stop, again = _word_border(data, start, end)
            ranges.append((start, stop))
            owners.append(text)
            start = again
        text += 1
    return ranges, owners


def _word_border(data: np.ndarray, start: int, end: int) -> tuple[int, int]:
    """Where a part that begins at ``start`` stops, between two words, and where the next one begins.

    The next part repeats as many words as the widest filter needs before its first new word. A part
    is longer than ``PART_BYTES`` only if those words are.
    """
    size = PART_BYTES
    while start + size < end:
        inside = _LETTER[data[start : start + size]]
        firsts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        if len(firsts) > _GAP:
            return start + int(firsts[-1]), start + int(firsts[-1 - _GAP])
        size *= 2
    return end, end


def _buffer(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    encoded = [t.encode() for t in texts]
    return np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)])


@dataclass
class LabelledTexts:
    """Some labelled texts: UTF-8 bytes with bounds, labels, languages by number (-1: unknown), and parts for counting."""

    data: np.ndarray
    bounds: np.ndarray
    toxic: np.ndarray
    spoken: np.ndarray
    part: np.ndarray

    def is_long(self) -> bool:
        """Whether this is a single text that is read in parts."""
        return len(self.toxic) == 1 and len(self.data) > PART_BYTES

    def reads(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Word features of all texts at once or, of a single long text, part by part."""
        if not self.is_long():
            yield word_features(self.data, self.bounds)
            return
        for start, stop in _parts(self.data, self.bounds)[0]:
            yield word_features(self.data[start:stop], np.array([0, stop - start]))

    def count_into(self, counts: np.ndarray) -> None:
        """Add to each bucket the texts that hold it: by part and label, then by language for stems."""
        held: list[list[np.ndarray]] = [[] for _ in self.toxic]
        stems: list[list[np.ndarray]] = [[] for _ in self.toxic]
        for features, words in self.reads():
            for text, (a, b) in enumerate(zip(words[:-1], words[1:])):
                held[text].append(np.unique(features[a:b]))
                stems[text].append(np.unique(features[a:b, 1]))
        for text, (part, toxic, spoken) in enumerate(zip(self.part, self.toxic, self.spoken)):
            counts[2 * part + toxic, _union(held[text])] += 1
            if spoken >= 0:
                counts[2 * COUNT_PARTS + spoken, _union(stems[text])] += 1

    def teach(self, network: TextNetwork, rate: float, passes: int) -> None:
        """Improve the filters on these texts; ``network.forms`` holds one table per part."""
        random = np.random.default_rng(7)
        if self.is_long():
            for _ in range(passes):
                _step(network, *self.long_windows(network), self.toxic, rate)
            return
        features, bounds = next(self.reads())
        features = features + _table_start(self.part, np.diff(bounds))
        for _ in range(passes):
            rows = random.permutation(len(self.toxic))
            for at in range(0, len(rows), STEP_TEXTS):
                texts = rows[at : at + STEP_TEXTS]
                _step(network, *network.best_windows(*_take(features, bounds, texts)), self.toxic[texts], rate)

    def long_windows(self, network: TextNetwork) -> tuple[np.ndarray, np.ndarray]:
        """The best windows of a single text over all its parts."""
        pooled, windows = None, None
        for features, words in self.reads():
            found, vectors = network.best_windows(features + _table_start(self.part, np.diff(words)), words)
            if pooled is None:
                pooled, windows = found, vectors
            better = found > pooled
            pooled, windows = np.where(better, found, pooled), np.where(better[..., None, None], vectors, windows)
        return pooled, windows

    def unseen_log_odds(self, network: TextNetwork) -> np.ndarray:
        """Log odds of each text, read with the counts of all other parts."""
        if self.is_long():
            return network.log_odds(self.long_windows(network)[0])
        features, bounds = next(self.reads())
        features = features + _table_start(self.part, np.diff(bounds))
        found = np.zeros(len(self.toxic), np.float32)
        for at in range(0, len(found), 256):
            rows = np.arange(at, min(at + 256, len(found)))
            found[rows] = network.log_odds(network.pooled(*_take(features, bounds, rows)))
        return found


def _union(found: list[np.ndarray]) -> np.ndarray:
    return found[0] if len(found) == 1 else np.unique(np.concatenate(found))


def _table_start(part: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each word, where the table of its text's part begins among those of all parts."""
    return np.repeat(part * BUCKETS, words).astype(np.int32)[:, None]


def _forms(clean: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The two numbers of each bucket from the clean and toxic texts that hold it; ``texts`` has both totals."""
    evidence = np.log((toxic + 0.5) / (texts[1] + 1)) - np.log((clean + 0.5) / (texts[0] + 1))
    common = np.log1p(toxic + clean) / np.log1p(texts.sum())
    return (np.stack([evidence / 4, common], axis=1) * (toxic + clean >= 3)[:, None]).astype(np.float32)


def untrained(counts: np.ndarray, texts: np.ndarray, spoken: np.ndarray) -> tuple[TextNetwork, np.ndarray]:
    """A network to start from, and the tables that leave out one part each.

    ``texts`` holds the number of texts by part and label, ``spoken`` by language.
    """
    by_part = counts[: 2 * COUNT_PARTS].reshape(COUNT_PARTS, 2, BUCKETS)
    total = by_part.sum(axis=0)
    others = [_forms(*(total - own), texts.sum(axis=0) - n) for own, n in zip(by_part, texts)]
    languages = np.log((counts[2 * COUNT_PARTS :].T + 0.5) / (spoken + 1))
    languages = (languages - languages.mean(axis=1, keepdims=True)).astype(np.float32)
    random = np.random.default_rng(7)
    filters = [random.normal(0, 0.1, (w, DEPTH, FILTERS)).astype(np.float32) for w in WIDTHS]
    for weights in filters:
        weights[:, ::2] += 0.5 / len(weights)
    size = len(WIDTHS) * FILTERS
    network = TextNetwork(
        _forms(*total, texts.sum(axis=0)), filters, np.zeros(size, np.float32), np.full(size, 2.0 / size, np.float32),
        -2.0, languages, np.zeros(len(spoken), np.float32),
    )
    return network, np.concatenate(others)


def learned(network: TextNetwork) -> np.ndarray:
    """All weights that training changes, in one row."""
    return np.concatenate([*(w.ravel() for w in network.filters), network.bias, network.output, [network.offset]])


def with_learned(network: TextNetwork, weights: np.ndarray) -> TextNetwork:
    """The network with the weights of such a row."""
    sizes = [w.size for w in network.filters] + [len(network.bias), len(network.output)]
    *filters, bias, output, offset = np.split(weights.astype(np.float32), np.cumsum(sizes))
    filters = [new.reshape(old.shape).copy() for new, old in zip(filters, network.filters)]
    return replace(network, filters=filters, bias=bias.copy(), output=output.copy(), offset=float(offset[0]))


def _rate(number: int) -> float:
    return 0.2 * (1 - number / ROUNDS)


def _passes(texts: int) -> int:
    """How often each text is learned from in a round: several times only if there are few."""
    return min(MOST_PASSES, -(-PASS_TEXTS // texts))


def train(texts: list[str], toxic: np.ndarray, languages: list[str | None]) -> TextNetwork:
    """Fit the network and its thresholds in this process."""
    names = sorted({x for x in languages if x is not None}) or [""]
    spoken = np.array([names.index(x) if x is not None else -1 for x in languages])
    part = _even_parts(spoken * 2 + toxic, COUNT_PARTS)
    rows = LabelledTexts(*_buffer(texts), toxic, spoken, part)
    counts = np.zeros((2 * COUNT_PARTS + len(names), BUCKETS), np.int64)
    rows.count_into(counts)
    sizes = np.bincount(2 * part + toxic, minlength=2 * COUNT_PARTS).reshape(COUNT_PARTS, 2)
    network, others = untrained(counts, sizes, np.bincount(spoken[spoken >= 0], minlength=len(names)))
    pupil = replace(network, forms=others)
    for number in range(ROUNDS):
        rows.teach(pupil, _rate(number), _passes(len(texts)))
    found = rows.unseen_log_odds(pupil)
    network = with_learned(network, learned(pupil))
    network.thresholds = np.array([_threshold(found[spoken == i], toxic[spoken == i]) for i in range(len(names))], np.float32)
    return network


def _even_parts(group: np.ndarray, parts: int) -> np.ndarray:
    """A part number for each row, at random, with the rows of each group spread evenly over the parts."""
    order = np.random.default_rng(7).permutation(len(group))
    order = order[np.argsort(group[order], kind="stable")]
    part = np.empty(len(group), np.int64)
    part[order] = np.arange(len(group)) % parts
    return part


def _take(features: np.ndarray, bounds: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    parts = [features[bounds[t] : bounds[t + 1]] for t in texts]
    return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def _step(network: TextNetwork, pooled: np.ndarray, windows: np.ndarray, toxic: np.ndarray, rate: float) -> None:
    """One step of gradient descent; only the words where a filter has its maximum count."""
    wrong = 1 / (1 + np.exp(-network.log_odds(pooled))) - toxic
    active = np.maximum(pooled + network.bias, 0)
    back = wrong[:, None] * network.output * (active > 0) / STEP_TEXTS
    network.output -= rate * (active.T @ wrong / STEP_TEXTS).astype(np.float32)
    network.offset -= rate * float(wrong.sum()) / STEP_TEXTS
    network.bias -= (rate * back.sum(axis=0)).astype(np.float32)
    for at, weights in enumerate(network.filters):
        own = slice(at * FILTERS, (at + 1) * FILTERS)
        weights -= (rate * np.einsum("tf,tfwd->wdf", back[:, own], windows[:, own, : len(weights)])).astype(np.float32)


def _threshold(log_odds: np.ndarray, toxic: np.ndarray, texts: np.ndarray | int = 1) -> float:
    """The threshold with the fewest errors, of equal ones the middle one; both kinds of error count the same.

    Each entry stands for as many equal texts as ``texts`` says.
    """
    if not toxic.any() or toxic.all():
        return 0.0
    order = np.argsort(log_odds, kind="stable")
    values, is_toxic = log_odds[order], toxic[order]
    texts = np.broadcast_to(texts, len(order))[order]
    errors = np.r_[0, np.cumsum(is_toxic * texts)] + (~is_toxic * texts).sum() - np.r_[0, np.cumsum(~is_toxic * texts)]
    edges = np.r_[values[0] - 1, (values[1:] + values[:-1]) / 2, values[-1] + 1]
    apart = np.r_[True, values[1:] > values[:-1], True]
    best = edges[apart & (errors == errors[apart].min())]
    return float(best[len(best) // 2])


def _labelled(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[LabelledTexts]:
    """The rows (text, lang, toxic, part) of Arrow batches in slices of bounded size."""
    number = {name: i for i, name in enumerate(names)}
    for batch in slices_by_bytes(batches, "text", SLICE_BYTES):
        spoken = np.array([number.get(x, -1) for x in batch.column("lang").to_pylist()])
        toxic, part = (np.array(batch.column(c).to_pylist()) for c in ("toxic", "part"))
        yield LabelledTexts(*utf8_buffer(batch.column("text")), toxic, spoken, part)


def train_on_labels(docs: DataFrame, labels: DataFrame | None = None) -> TextNetwork | None:
    """Fit on all rows of ``docs`` (doc_id, text, lang) that have a label.

    ``toxic`` is a column of ``labels`` (doc_id, toxic) or, without them, of ``docs``; of several
    labels of one document the highest counts. None if the rows do not show both labels.
    The labelled rows are kept on the executors' disks while training reads them. To Spark's driver
    come sums per bucket and the few weights of the filters, whose size does not depend on the rows.
    """
    rows = docs.where("text IS NOT NULL")
    if labels is not None:
        highest = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        rows = rows.join(highest.hint("merge"), "doc_id")
    rows = rows.where("toxic IS NOT NULL").select("text", "lang", F.col("toxic").cast("boolean").alias("toxic"))
    rows = rows.withColumn("part", (F.monotonically_increasing_id() % COUNT_PARTS).cast("int"))
    rows = rows.persist(StorageLevel.DISK_ONLY)
    try:
        return _train_on_rows(rows)
    finally:
        rows.unpersist()


def _train_on_rows(rows: DataFrame) -> TextNetwork | None:
    groups = rows.groupBy("part", "toxic", "lang").count().collect()
    names = sorted({g["lang"] for g in groups if g["lang"] is not None}) or [""]
    texts, spoken = np.zeros((COUNT_PARTS, 2), np.int64), Counter()
    for part, toxic, lang, n in groups:
        texts[part, int(toxic)] += n
        spoken[lang] += n
    if not texts.sum(axis=0).all():
        return None
    ship_python_code()
    total = int(texts.sum())
    # Each task sends one sum per bucket, so few large tasks shuffle less.
    counts = _bucket_counts(rows.coalesce(max(1, total // COUNT_TASK_TEXTS)), names)
    network, others = untrained(counts, texts, np.array([spoken[n] for n in names]))
    shared = rows.sparkSession.sparkContext.broadcast(others)
    readers = rows.coalesce(max(1, total // TASK_TEXTS))
    for number in range(ROUNDS):
        network = _taught(readers, names, network, shared, _rate(number), _passes(total))
    network.thresholds = _thresholds(rows, names, network, shared)
    return network


def _bucket_counts(rows: DataFrame, names: list[str]) -> np.ndarray:
    """In how many rows each bucket occurs: by part and label, then by language for stems."""
    columns = [f"n{i}" for i in range(2 * COUNT_PARTS + len(names))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(columns), BUCKETS), np.int32)
        for texts in _labelled(batches, names):
            texts.count_into(counts)
        held = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
        for at in range(0, len(held), PRODUCT_ROWS):
            own = held[at : at + PRODUCT_ROWS]
            yield pa.RecordBatch.from_arrays([pa.array(own), *map(pa.array, counts[:, own])], ["bucket", *columns])

    found = rows.select("text", "lang", "toxic", "part").mapInArrow(count, ", ".join(f"{c} int" for c in ["bucket", *columns]))
    sums = found.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
    counts = np.zeros((len(columns), BUCKETS), np.int64)
    for i, column in enumerate(columns):
        counts[i, sums.column("bucket").to_numpy()] = sums.column(column).to_numpy()
    return counts


def _taught(
    rows: DataFrame, names: list[str], network: TextNetwork, others: Broadcast, rate: float, passes: int
) -> TextNetwork:
    """The network after one round: the mean of what each task learned, weighted by its rows."""
    start = replace(network, forms=None, languages=None)

    def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pupil, seen = replace(with_learned(start, learned(start)), forms=others.value), 0
        for texts in _labelled(batches, names):
            texts.teach(pupil, rate, passes)
            seen += len(texts.toxic)
        if seen:
            yield pa.RecordBatch.from_pydict({"seen": [seen], "weights": [learned(pupil).tolist()]})

    found = rows.mapInArrow(teach, "seen long, weights array<double>").collect()
    return with_learned(network, np.average([r["weights"] for r in found], axis=0, weights=[r["seen"] for r in found]))


def _thresholds(rows: DataFrame, names: list[str], network: TextNetwork, others: Broadcast) -> np.ndarray:
    """Each language's threshold from the unseen scores of all its rows, counted in steps of 1 / ``SCORE_STEPS``."""
    start = replace(network, forms=None, languages=None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _labelled(batches, names):
            found = np.clip(texts.unseen_log_odds(replace(start, forms=others.value)), -30, 30)
            steps = np.rint(found * SCORE_STEPS).astype(np.int32)
            columns = [texts.spoken.astype(np.int32), texts.toxic, steps]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["spoken", "toxic", "step"])

    found = rows.mapInArrow(score, "spoken int, toxic boolean, step int").groupBy("spoken", "toxic", "step").count().toArrow()
    spoken, toxic, step, texts = (found.column(c).to_numpy() for c in ("spoken", "toxic", "step", "count"))
    own = [spoken == i for i in range(len(names))]
    return np.array([_threshold(step[o] / SCORE_STEPS, toxic[o], texts[o]) for o in own], np.float32)


def score_toxicity(docs: DataFrame, network: TextNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score, predicted) for every row; ``predicted`` is 1 from a score of 0.5."""
    narrow = id_and_text(docs, id_col, text_col)
    if network is None:
        return narrow.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_bytes(batches, "text", 4 * PART_BYTES):
            scores = shared.value.scores(*utf8_buffer(batch.column("text")))
            columns = [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted"])

    ship_python_code()
    return narrow.mapInArrow(run, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, network: TextNetwork | None, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores 0.5 or more; columns are unchanged."""
    if network is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_bytes(batches, text_col, 4 * PART_BYTES):
            scores = shared.value.scores(*utf8_buffer(batch.column(text_col).fill_null("")))
            yield batch.filter(pa.array(scores < 0.5))

    ship_python_code()
    return docs.mapInArrow(run, docs.schema)
