"""Score text quality with a linear-chain conditional random field over lines.

Every line is good or bad. Its own make-up and that of the lines beside it speak for either,
and neighbours tend to agree. Forward-backward gives each line's probability of being good; the
mean over the lines, weighted by length, becomes the score of the document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.batches import add_columns, keep_rows, utf8

#: Labelled documents that a model is fitted on, at most about so many.
TRAIN_DOCS = 3_000
#: A document is predicted good from this score on.
GOOD_FROM = 0.7


def _marks(letters: str) -> np.ndarray:
    table = np.zeros(256, np.float32)
    table[list(letters.encode())] = 1
    return table


#: Byte classes whose share of a line is a feature, and the shares (repeated words last) that count in full.
FULL = np.array([0.1, 0.08, 0.1, 0.4, 0.3, 0.2, 0.4])
CLASSES = [_marks("#$%&*@^~<>{}[]\\=+_"), _marks("|"), _marks("!"), _marks("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _marks("0123456789"), _marks(".,;:?")]


@dataclass
class Lines:
    """Features of all lines of a batch, their lengths in bytes, and each text's first line."""

    features: np.ndarray
    sizes: np.ndarray
    first: np.ndarray


def _repeats(data: np.ndarray, line_ends: np.ndarray) -> np.ndarray:
    """Per line, the share of words that equal the word before, told by size and first bytes."""
    borders = np.flatnonzero((data == 32) | (data == 10))
    starts = np.concatenate([[0], borders[:-1] + 1])
    sizes = borders - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    head = np.lib.stride_tricks.sliding_window_view(padded, 8)[starts].copy().view(np.uint64)[:, 0]
    head <<= (8 * (8 - np.minimum(sizes, 8))).astype(np.uint64) % np.uint64(64)
    same = np.concatenate([[False], (head[1:] == head[:-1]) & (sizes[1:] == sizes[:-1]) & (sizes[1:] > 0)])
    first = np.concatenate([[0], np.searchsorted(borders, line_ends)[:-1] + 1])
    words = np.add.reduceat((sizes > 0).astype(np.float32), first)
    return np.add.reduceat(same.astype(np.float32), first) / np.maximum(words, 1)


def read_lines(texts: pa.Array) -> Lines:
    """Split texts into lines and describe them. A null or empty text is one empty line."""
    data, offsets = utf8(texts)
    data = np.insert(data, offsets[1:], 10)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    sizes = (ends - starts).astype(np.float32)
    own = np.stack([np.add.reduceat(c[data], starts) / np.maximum(sizes, 1) for c in CLASSES] + [_repeats(data, ends)], axis=1)
    own = np.minimum(own / FULL, 1)
    first = np.searchsorted(ends, offsets + np.arange(len(offsets)))
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    shape = np.stack([np.log1p(sizes) / 5, np.ones_like(sizes)], axis=1)
    return Lines(np.concatenate([own, (before + after) / 2, shape], axis=1), sizes, first)


def marginals(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once: probability of each state per line, and the
    expected number of moves between states.

    ``scores`` holds the log weight of each state per line, ``moves`` that of each move.
    """
    weight, step = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(moves)
    order = np.argsort(-np.diff(first), kind="stable")
    start, lengths = first[:-1][order], np.diff(first)[order]
    counts = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")  # texts longer than t
    ahead, behind, pairs = np.zeros_like(weight), np.ones_like(weight), np.zeros_like(step)
    for t, n in enumerate(counts):
        at = start[:n] + t
        ahead[at] = weight[at] * (ahead[at - 1] @ step if t else 1)
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    for t in range(len(counts) - 1, 0, -1):
        at = start[:counts[t]] + t
        coming = weight[at] * behind[at]
        joint = ahead[at - 1][:, :, None] * step * coming[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back = coming @ step.T
        behind[at - 1] = back / back.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both / both.sum(axis=1, keepdims=True), pairs


@dataclass
class QualityModel:
    """Weights of line features for the state good, of moves, and of the final calibration."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def good_lines(self, lines: Lines) -> np.ndarray:
        good = lines.features @ self.weights
        return marginals(np.stack([np.zeros_like(good), good], axis=1), self.moves, lines.first)[0][:, 1]

    def good_share(self, lines: Lines) -> np.ndarray:
        """Mean probability of good lines, weighted by length."""
        weight = lines.sizes + 1
        total = np.add.reduceat(weight, lines.first[:-1])
        return np.add.reduceat(self.good_lines(lines) * weight, lines.first[:-1]) / total

    def score(self, texts: pa.Array) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        return 1 / (1 + np.exp(-(self.slope * self.good_share(read_lines(texts)) + self.offset)))


def fit(texts: list[str], labels: list[int], rounds: int = 3, steps: int = 80) -> QualityModel:
    """Learn from labelled documents (1 good, 0 bad).

    Lines begin with the label of their document. After each round, lines of bad documents that
    the model finds good count as good, since bad documents often hold a few good lines. With no
    documents, or labels of one value only, every text gets the share of good labels.
    """
    lines = read_lines(pa.array(texts, pa.string())) if texts else None
    width = 2 * (len(CLASSES) + 1) + 2
    good = np.array(labels, float)
    if lines is None or good.min() == good.max():
        share = (good.sum() + 1) / (len(good) + 1)
        return QualityModel(np.zeros(width), np.zeros((2, 2)), 0.0, float(np.log(share / (1.001 - share))))
    of_line = np.repeat(good, np.diff(lines.first))
    target = of_line.copy()
    model = QualityModel(np.zeros(width), np.zeros((2, 2)))
    inner = np.setdiff1d(np.arange(len(target)), lines.first[:-1])
    for _ in range(rounds):
        seen = np.zeros((2, 2))
        np.add.at(seen, (target[inner - 1].astype(int), target[inner].astype(int)), 1)
        mean, square = np.zeros(width + 4), np.zeros(width + 4)
        for step in range(1, steps + 1):  # gradient ascent with momentum and scaled steps
            good_score = lines.features @ model.weights
            state, pairs = marginals(np.stack([np.zeros_like(good_score), good_score], axis=1), model.moves, lines.first)
            gradient = np.concatenate([lines.features.T @ (target - state[:, 1]), (seen - pairs).ravel()]) / len(target)
            gradient -= 1e-4 * np.concatenate([model.weights, model.moves.ravel()])
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
            move = 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
            model.weights, model.moves = model.weights + move[:width], model.moves + move[width:].reshape(2, 2)
        target = np.where((of_line == 0) & (model.good_lines(lines) > 0.5), 1.0, of_line)
    share = model.good_share(lines)
    slope, offset = 1.0, 0.0
    for _ in range(30):  # Newton steps of a logistic fit with a slight pull to zero
        p = 1 / (1 + np.exp(-(slope * share + offset)))
        w, x = p * (1 - p), np.stack([share, np.ones_like(share)], axis=1)
        change = np.linalg.solve((x * w[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (good - p) - 0.1 * np.array([slope, offset]))
        slope, offset = slope + change[0], offset + change[1]
    return QualityModel(model.weights, model.moves, float(slope), float(offset))


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, most: int, doc_id: str = "doc_id", text: str = "text") -> tuple[list[str], list[int]]:
    """Texts and labels of about ``most`` labelled documents at most, chosen by a hash of the id."""
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).select(doc_id, F.col(label).cast("int").alias("label"))
    every = -(-known.count() // most) or 1
    chosen = {r[0]: r[1] for r in known.where(F.pmod(F.xxhash64(doc_id), F.lit(every)) == 0).collect()}
    rows = docs.where(F.col(doc_id).isin(list(chosen))).select(doc_id, F.coalesce(text, F.lit("")).alias("text")).collect()
    return [r["text"] for r in rows], [chosen[r[doc_id]] for r in rows]


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to every row. A null text counts as empty."""
    return add_columns(docs, text, T.StructType([T.StructField("score", T.DoubleType())]),
                       lambda: lambda batch: [model.score(batch.column(text))])


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Keep the rows whose text scores at least GOOD_FROM; columns stay."""
    return keep_rows(docs, text, lambda: lambda batch: model.score(batch.column(text)) >= GOOD_FROM)
