"""A byte-level convolutional network in NumPy that scores text quality.

Bytes are embedded, and learned filters of ``WIDTH`` bytes slide over the whole
text. Their mean activations per overlapping chunk feed a small hidden
layer, whose units are max-pooled over all chunks and combined into one
probability. Training runs on the driver over a bounded sample; scoring runs
in tasks over whole texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellscope.llm.labelled import held_out, sample_texts, score_texts

EMBEDDED, STRIDE, WIDTH, FILTERS, HIDDEN = 6, 4, 8, 24, 16
HALF_CHUNK = 64                     # steps; a chunk has two halves and shares each with a neighbour
SLICE_BYTES = 1 << 20
SAMPLE_TEXTS, EPOCHS, BATCH, RATE = 3000, 14, 64, 0.01


class ByteNetwork:
    """Weights, forward pass and gradients of the network."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)
        fan = EMBEDDED * WIDTH
        shapes = {"embed": (256, EMBEDDED), "filters": (fan, FILTERS), "shift": (FILTERS,),
                  "hidden": (FILTERS, HIDDEN), "hidden_shift": (HIDDEN,), "out": (HIDDEN,), "out_shift": (1,)}
        scale = {"embed": 1.0, "filters": (2 / fan) ** 0.5, "hidden": (2 / FILTERS) ** 0.5, "out": 0.2}
        self.weights = {k: (draw.normal(0, scale[k], s) if k in scale else np.zeros(s)).astype(np.float32)
                        for k, s in shapes.items()}

    @staticmethod
    def steps(text: bytes) -> np.ndarray:
        """The bytes in rows of ``STRIDE``, padded with spaces to whole half chunks plus the last filter's reach."""
        halves = max(2, -(-len(text) // (STRIDE * HALF_CHUNK)))
        padded = np.full((halves * HALF_CHUNK + WIDTH // STRIDE - 1) * STRIDE, 32, np.uint8)
        padded[:len(text)] = np.frombuffer(text, np.uint8)
        return padded.reshape(-1, STRIDE)

    def chunks(self, rows: np.ndarray):
        """Mean filter activations per chunk, with what the gradient needs."""
        w = self.weights
        embedded = w["embed"][rows].reshape(len(rows), -1)
        size = embedded.shape[1]
        count = len(rows) - WIDTH // STRIDE + 1
        active = w["shift"] + sum(embedded[i:i + count] @ w["filters"][i * size:(i + 1) * size] for i in range(WIDTH // STRIDE))
        np.maximum(active, 0, out=active)
        halves = active.reshape(-1, HALF_CHUNK, FILTERS).mean(1)
        return (halves[:-1] + halves[1:]) / 2, active, embedded

    def score(self, text: bytes) -> float:
        """Probability of good quality, from every chunk of the text."""
        best, start, step = None, 0, SLICE_BYTES
        while start == 0 or start < len(text) - STRIDE * HALF_CHUNK:
            means = self.chunks(self.steps(text[start:start + step + STRIDE * HALF_CHUNK]))[0]
            units = np.maximum(means @ self.weights["hidden"] + self.weights["hidden_shift"], 0).max(0)
            best = units if best is None else np.maximum(best, units)
            start += step
        return float(1 / (1 + np.exp(-np.clip(best @ self.weights["out"] + self.weights["out_shift"][0], -30, 30))))

    def gradient(self, rows: np.ndarray, label: int, weight: float, into: dict[str, np.ndarray]) -> None:
        """Add the gradient of the weighted log loss of one text."""
        w = self.weights
        means, active, embedded = self.chunks(rows)
        hidden = means @ w["hidden"] + w["hidden_shift"]
        top = hidden.argmax(0)
        units = np.maximum(hidden[top, np.arange(HIDDEN)], 0)
        error = weight * (1 / (1 + np.exp(-np.clip(units @ w["out"] + w["out_shift"][0], -30, 30))) - label)
        into["out"] += error * units
        into["out_shift"] += error
        back = error * w["out"] * (units > 0)
        into["hidden"] += means[top].T * back
        into["hidden_shift"] += back
        halves = np.zeros((len(means) + 1, FILTERS), np.float32)
        np.add.at(halves, top, (w["hidden"] * back).T / 2)
        np.add.at(halves, top + 1, (w["hidden"] * back).T / 2)
        through = np.repeat(halves / HALF_CHUNK, HALF_CHUNK, axis=0) * (active > 0)
        into["shift"] += through.sum(0)
        size, count = embedded.shape[1], len(active)
        down = np.zeros_like(embedded)
        for i in range(WIDTH // STRIDE):
            part = slice(i * size, (i + 1) * size)
            into["filters"][part] += embedded[i:i + count].T @ through
            down[i:i + count] += through @ w["filters"][part].T
        flat, down = rows.ravel(), down.reshape(-1, EMBEDDED)
        for j in range(EMBEDDED):
            into["embed"][:, j] += np.bincount(flat, down[:, j], minlength=256)


def train(texts: list[bytes], labels: list[int], seed: int = 5) -> ByteNetwork:
    """Fit a network by Adam; both classes weigh the same. Without both classes it stays untrained."""
    network, draw = ByteNetwork(seed), np.random.default_rng(seed)
    labels = np.array(labels, int)
    if len(set(labels.tolist())) < 2:
        return network
    rows = [network.steps(t) for t in texts]
    share = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    first = {k: np.zeros_like(v) for k, v in network.weights.items()}
    second = {k: np.zeros_like(v) for k, v in network.weights.items()}
    step, total = 0, EPOCHS * -(-len(texts) // BATCH)
    for _ in range(EPOCHS):
        order = draw.permutation(len(texts))
        for start in range(0, len(order), BATCH):
            step += 1
            slope = {k: np.zeros_like(v) for k, v in network.weights.items()}
            part = order[start:start + BATCH]
            for i in part:
                network.gradient(rows[i], labels[i], share[i] / len(part), slope)
            rate = RATE * (1 - step / (total + 1))
            for k, g in slope.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                network.weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return network


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", parts: int = 3, part: int = 1, sample: int = SAMPLE_TEXTS) -> DataFrame:
    """Quality scores of all documents by a network trained on at most ``sample`` labelled ones.

    Rows whose id has checksum remainder ``part`` modulo ``parts`` never train it.
    NULL and empty texts are scored as blanks. Without labels of both classes
    the scores say nothing. Ties and repeated rows get equal scores.
    """
    apart = held_out(id_col, parts, part)
    network = train(*sample_texts(docs, labels, id_col, text_col, label_col, apart, sample))

    def score(texts: pa.Array) -> np.ndarray:
        return np.array([network.score((t.as_py() or "").encode()) for t in texts])
    return score_texts(docs, id_col, text_col, score, apart.alias("held_out"))
