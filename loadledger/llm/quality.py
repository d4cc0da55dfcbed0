"""Document quality by attention over passages.

A document is a bag of passages of about a thousand bytes.  Each passage is
encoded from how its characters follow one another and how its words repeat; a
gated attention network, trained on the labels of whole documents, learns which
passages decide, and the weighted passage representation is scored.  A page of
junk inside a long clean document is therefore seen, not averaged away.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import BROADCAST_IDS, materialize_table, prepare_workers
from .words import BLANK_SEPARATED, located_words

#: Documents scored below this are bad.
LEAST_QUALITY = 0.7
PASSAGE_BYTES = 1000
#: Training steps, each over all labelled documents.
STEPS = 40
#: Distances in words at which repetition is measured.
_LAGS = (1, 2, 3, 4, 6, 8)

# Characters by role: each string is one class; letters, digits and the rest follow.
_SIGNS = ["\n\r", "\t ", ".", ",", "!?", "'\"-:;()", "#$%&*@^~+=", "|<>{}[]\\/_`"]


def _character_classes() -> np.ndarray:
    classes = np.zeros(256, dtype=np.int64)
    for number, signs in enumerate(_SIGNS, 1):
        classes[list(signs.encode())] = number
    n = len(_SIGNS)
    for number, (low, high) in enumerate([(65, 91), (97, 123), (48, 58), (128, 192), (192, 256)], n + 1):
        classes[low:high] = number
    return classes


_CLASSES = _character_classes()
_N = int(_CLASSES.max()) + 1
FEATURES = _N * _N + len(_LAGS) + 2


def passage_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all passages of the texts, and each text's number of
    passages.  A null or empty text is one empty passage."""
    rows, counts = [], []
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        n = max(1, round(len(data) / PASSAGE_BYTES))
        size = -(-max(1, len(data)) // n)
        kinds = _CLASSES[np.frombuffer(data, dtype=np.uint8)]
        passage = np.arange(len(data)) // size
        pairs = passage[1:] * (_N * _N) + kinds[:-1] * _N + kinds[1:]
        follow = np.bincount(pairs, minlength=n * _N * _N).reshape(n, -1)[:, : _N * _N]
        words, starts = located_words(data, BLANK_SEPARATED)
        of_word = starts // size
        n_words = np.bincount(of_word, minlength=n)[:n]
        out = np.empty((n, FEATURES), dtype=np.float32)
        out[:, : _N * _N] = np.sqrt(follow / np.maximum(1, follow.sum(axis=1, keepdims=True)))
        for i, lag in enumerate(_LAGS, _N * _N):
            again = of_word[lag:][words[lag:] == words[:-lag]]
            out[:, i] = np.bincount(again, minlength=n)[:n] / np.maximum(1, n_words)
        out[:, -2] = np.log1p(n_words)
        out[:, -1] = np.log1p(follow.sum(axis=1) / np.maximum(1, n_words))
        rows.append(out)
        counts.append(n)
    return np.concatenate(rows) if rows else np.empty((0, FEATURES), np.float32), np.array(counts, dtype=np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the attention gates and the final score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w, first = self.weights, np.cumsum(counts) - counts
        bag = np.repeat(np.arange(len(counts)), counts)
        hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(hidden @ w["content"]), _sigmoid(hidden @ w["gate"])
        logits = (content * gate) @ w["attend"]
        share = np.exp(logits - np.maximum.reduceat(logits, first)[bag])
        share /= np.add.reduceat(share, first)[bag]
        pooled = np.add.reduceat(share[:, None] * hidden, first)
        score = _sigmoid(pooled @ w["score"] + w["score_bias"])
        return dict(first=first, bag=bag, hidden=hidden, content=content, gate=gate, share=share, pooled=pooled, score=score)

    def scores(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The score of each document from its passages' features."""
        if not len(counts):
            return np.empty(0)
        return self._forward((features - self.mean) / self.scale, counts)["score"]

    def gradient(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss in every weight; x is standardised."""
        w, f = self.weights, self._forward(x, counts)
        error = (f["score"] - labels) / len(labels)
        pooled = error[:, None] * w["score"]
        by_share = (pooled[f["bag"]] * f["hidden"]).sum(axis=1)
        expected = np.add.reduceat(f["share"] * by_share, f["first"])[f["bag"]]
        logits = f["share"] * (by_share - expected)
        gated = logits[:, None] * w["attend"]
        content = gated * f["gate"] * (1 - f["content"] ** 2)
        gate = gated * f["content"] * f["gate"] * (1 - f["gate"])
        hidden = f["share"][:, None] * pooled[f["bag"]] + content @ w["content"].T + gate @ w["gate"].T
        hidden *= 1 - f["hidden"] ** 2
        return {
            "encode": x.T @ hidden, "encode_bias": hidden.sum(axis=0), "content": f["hidden"].T @ content,
            "gate": f["hidden"].T @ gate, "attend": (f["content"] * f["gate"]).T @ logits,
            "score": f["pooled"].T @ error, "score_bias": error.sum(),
        }


SHAPES = {"encode": (FEATURES, 16), "encode_bias": (16,), "content": (16, 8), "gate": (16, 8), "attend": (8,), "score": (16,)}


def _totals(bags: DataFrame, add: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``add``, a vector of sums over some documents, for all of them.  It takes their
    passages' features, their numbers of passages and their labels.  Each task adds up
    its own documents, so only one vector a task reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                parts = [np.frombuffer(x.as_buffer(), dtype=np.float16).reshape(-1, FEATURES) for x in batch.column(0)]
                found = add(np.concatenate(parts).astype(np.float32), np.array([len(p) for p in parts]), batch.column(1).to_numpy())
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total.astype(np.float64).tobytes()]})

    rows = bags.select("x", "y").mapInArrow(run, "total binary").collect()
    return sum((np.frombuffer(r["total"]) for r in rows), np.zeros(1))


def _moments(x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    return np.concatenate([[len(labels), len(x)], x.sum(axis=0), (x * x).sum(axis=0)])


def fit(bags: DataFrame, steps: int = STEPS, decay: float = 1e-4) -> AttentionModel:
    """Train on the passages ``x`` and the label ``y`` of each document, with Adam steps
    of falling size.  Every step follows the gradient over all documents.  With nothing to
    learn from, nothing speaks against a text, and all score 1."""
    moments = _totals(bags, _moments)
    if len(moments) == 1:
        return AttentionModel(np.zeros(FEATURES), np.ones(FEATURES), {k: np.zeros(s) for k, s in SHAPES.items()} | {"score_bias": np.array(np.inf)})
    n_docs, n_passages = moments[:2]
    mean, squares = moments[2:].reshape(2, -1) / n_passages
    rng = np.random.default_rng(0)
    weights = {k: rng.normal(0, 1 / np.sqrt(shape[0]), shape) for k, shape in SHAPES.items()}
    scale = np.sqrt(np.maximum(squares - mean**2, 0)) + 0.02
    model = AttentionModel(mean, scale, weights | {"encode_bias": np.zeros(16), "score_bias": np.zeros(())})
    ends = np.cumsum([w.size for w in model.weights.values()])[:-1]

    def gradient(x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
        found = model.gradient((x - model.mean) / model.scale, counts, labels)
        return np.concatenate([found[k].ravel() for k in model.weights]) * len(labels)

    speed = power = 0.0
    for step in range(1, steps + 1):
        flat = np.concatenate([w.ravel() for w in model.weights.values()])
        g = _totals(bags, gradient) / n_docs + decay * flat
        speed = 0.9 * speed + 0.1 * g
        power = 0.999 * power + 0.001 * g * g
        move = speed / (1 - 0.9**step) / (np.sqrt(power / (1 - 0.999**step)) + 1e-8)
        flat = flat - 0.05 * (1 - 0.9 * step / steps) * move
        model.weights = {k: part.reshape(w.shape) for (k, w), part in zip(model.weights.items(), np.split(flat, ends), strict=True)}
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> AttentionModel:
    """Train on all labelled documents.

    ``labels`` has doc_id and the label, 0 or 1; rows without a label or a
    document are ignored.  The features of the passages are stored once, at less than half
    the size of the texts, and read again for each step.
    """
    prepare_workers(docs.sparkSession)
    known = labels.select("doc_id", F.col(label).cast("double").alias("y")).dropna().dropDuplicates(["doc_id"])
    few = known.count() <= BROADCAST_IDS

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [passage_features([text])[0].astype(np.float16).tobytes() for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(features, pa.binary()), batch.column(1)], ["x", "y"])

    learned = docs.select("doc_id", "text").join(F.broadcast(known) if few else known, "doc_id").select("text", "y")
    return fit(materialize_table(learned.mapInArrow(encode, "x binary, y double"), "passages"))


def score(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``score``, 0 to 1 and higher for better texts, to every document.
    Null and empty texts are scored as one empty passage.  Other columns stay;
    one named score is replaced."""
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("double")
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(model.scores(*passage_features(batch.to_pylist())), pa.float64())

    return docs.withColumn("score", scored("text"))
