"""Quality scores from a convolutional network over the bytes of a text.

Filters over eight bytes slide along the whole text.  Each filter's strongest
response is taken in chunks of 512 bytes that overlap by half.  A hidden layer
judges each chunk, and its largest and mean judgements over all chunks give one
probability.  The network is trained with numpy on a bounded sample of labelled
texts and applied to all texts in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.words import text_bytes, text_slices

KERNEL, STRIDE, BLOCK = 8, 4, 256
"""Bytes seen by a filter, bytes between its places, and half a chunk."""
SLICE_BYTES = 1 << 17
SCORED_BLOCKS = 512
"""The filters respond to so many blocks at once."""
LONGEST_SAMPLE = 1 << 17
"""Longer texts, in characters, are scored but not learnt from."""


def _laid_out(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a slice of texts, each in whole blocks with zeros after it, and the number of blocks of each."""
    data, ends = text_bytes(texts)
    blocks = (np.diff(ends) + KERNEL) // BLOCK + 1
    first = np.concatenate([[0], np.cumsum(blocks)]) * BLOCK
    laid = np.zeros(first[-1] + KERNEL, np.uint8)
    for place, begin, end in zip(first, ends, ends[1:]):
        laid[place : place + end - begin] = data[begin:end]
    return laid, blocks


class ByteNetwork:
    """Weights: ``filters`` (place in the kernel, byte, filter), ``hidden`` and ``out``, each with its offsets."""

    def __init__(self, n_filters: int = 32, n_hidden: int = 16, seed: int = 9):
        draw = np.random.default_rng(seed)
        self.weights = {
            "filters": draw.normal(0, 0.3, (KERNEL, 256, n_filters)).astype(np.float32),
            "hidden": draw.normal(0, 1 / np.sqrt(n_filters), (n_filters, n_hidden)).astype(np.float32),
            "hidden_offset": np.zeros(n_hidden, np.float32),
            "out": draw.normal(0, 0.1, 2 * n_hidden).astype(np.float32),
            "out_offset": np.zeros(1, np.float32),
        }

    def _respond(self, laid: np.ndarray) -> np.ndarray:
        """Every filter's response at every place of whole blocks, which are followed by ``KERNEL`` more bytes."""
        filters, places = self.weights["filters"], (len(laid) - KERNEL) // STRIDE
        response = np.zeros((places, filters.shape[2]), np.float32)
        for k in range(KERNEL):
            response += filters[k][laid[k : k + places * STRIDE : STRIDE]]
        return response.reshape(-1, BLOCK // STRIDE, filters.shape[2])

    def _judge(self, peak: np.ndarray, blocks: np.ndarray) -> dict[str, np.ndarray]:
        """The layers above the filters, from the strongest responses in each block and the number of blocks of each text."""
        w, first = self.weights, np.concatenate([[0], np.cumsum(blocks)])
        # A chunk is a block and the next one of the same text; a text of one block is one chunk.
        chunks = np.maximum(blocks - 1, 1)
        start = np.concatenate([[0], np.cumsum(chunks)])
        left = np.arange(start[-1]) + np.repeat(first[:-1] - start[:-1], chunks)
        right = left + np.repeat(blocks > 1, chunks)
        pooled = np.maximum(peak[left], peak[right])
        judged = np.maximum(pooled @ w["hidden"] + w["hidden_offset"], 0)
        most = np.maximum.reduceat(judged, start[:-1])
        mean = np.add.reduceat(judged, start[:-1]) / chunks[:, None]
        features = np.concatenate([most, mean], axis=1)
        logit = features @ w["out"] + w["out_offset"]
        return {
            "chunks": chunks, "left": left, "right": right, "pooled": pooled,
            "judged": judged, "most": most, "features": features, "logit": logit,
        }

    def _forward(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """All layers for a slice of texts, kept for the gradients."""
        laid, blocks = _laid_out(texts)
        response = self._respond(laid)
        peak = response.max(axis=1)
        return {"laid": laid, "response": response, "peak": peak, **self._judge(peak, blocks)}

    def logits(self, texts: pa.Array) -> np.ndarray:
        """One number for each text.  Only a few blocks at a time meet the filters, so a long text takes little memory."""
        laid, blocks = _laid_out(texts)
        step, last = SCORED_BLOCKS * BLOCK, len(laid) - KERNEL
        peaks = [self._respond(laid[i : min(i + step, last) + KERNEL]).max(axis=1) for i in range(0, last, step)]
        return self._judge(np.concatenate(peaks), blocks)["logit"].astype(np.float64)

    def _gradients(self, texts: pa.Array, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(texts)
        error = ((1 / (1 + np.exp(-f["logit"])) - labels) / len(labels)).astype(np.float32)
        back = np.repeat(error[:, None] * w["out"], f["chunks"], axis=0)
        n = w["hidden"].shape[1]
        is_most = f["judged"] == np.repeat(f["most"], f["chunks"], axis=0)
        judged = (back[:, :n] * is_most + back[:, n:] / np.repeat(f["chunks"], f["chunks"])[:, None]) * (f["judged"] > 0)
        pooled = judged @ w["hidden"].T
        from_left = f["peak"][f["left"]] >= f["peak"][f["right"]]
        block = np.where(from_left, f["left"][:, None], f["right"][:, None])
        n_filters = pooled.shape[1]
        columns = np.broadcast_to(np.arange(n_filters), pooled.shape)
        place = block * (BLOCK // STRIDE) + f["response"].argmax(axis=1)[block, columns]
        filters = np.stack(
            [
                np.bincount(
                    (f["laid"][place * STRIDE + k].astype(np.int64) * n_filters + columns).ravel(),
                    pooled.ravel(),
                    256 * n_filters,
                ).reshape(256, n_filters)
                for k in range(KERNEL)
            ]
        )
        return {
            "filters": filters,
            "hidden": f["pooled"].T @ judged,
            "hidden_offset": judged.sum(axis=0),
            "out": error @ f["features"],
            "out_offset": error.sum(keepdims=True),
        }

    def fit(self, texts: list[str], labels: list[int], epochs: int = 12, batch: int = 32, rate: float = 0.01) -> None:
        """Minimise the log loss with Adam."""
        order, labels = np.random.default_rng(1), np.asarray(labels, np.float32)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        column, step = pa.array(texts, pa.large_string()), 0
        steps = epochs * -(-len(texts) // batch)
        for _ in range(epochs):
            shuffled = order.permutation(len(texts))
            for i in range(0, len(texts), batch):
                rows, step = shuffled[i : i + batch], step + 1
                for k, g in self._gradients(column.take(pa.array(rows)), labels[rows]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    change = (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                    self.weights[k] -= (rate * (1 - step / (steps + 1)) * change).astype(np.float32)


def train_quality(
    docs: DataFrame, labels: DataFrame, learn_from: Column, sample: int = 4000, id_column: str = "doc_id", text_column: str = "text"
) -> ByteNetwork:
    """Train on at most ``sample`` labelled documents, half of each class where there are enough.

    ``labels`` has the id and ``quality`` (0 or 1; null rows are ignored).
    ``learn_from`` is a condition on the labelled rows.  The sample is the rows with
    the smallest hashes of their ids, so it is the same in every run.  Texts of over
    ``LONGEST_SAMPLE`` characters are left out of it, which bounds its size.
    """
    marked = labels.filter(learn_from).filter(F.col("quality").isin(0, 1)).select(F.col(id_column).alias("id"), "quality")
    counts = {r["quality"]: r["count"] for r in marked.groupBy("quality").count().collect()}
    chosen = None
    for quality in (0, 1):
        part = marked.filter(F.col("quality") == quality).orderBy(F.xxhash64("id"), "id").limit(sample // 2)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = sorted(((r["id"], r["text"], r["quality"]) for r in texts.filter(F.length("text") <= LONGEST_SAMPLE).join(chosen, "id").collect()), key=str)
    network = ByteNetwork()
    if rows:
        network.fit([r[1] for r in rows], [r[2] for r in rows])
        taken = [sum(r[2] == quality for r in rows) for quality in (0, 1)]
        if all(taken) and all(counts.get(q) for q in (0, 1)):
            # The sample is balanced, the documents are not.
            network.weights["out_offset"] += np.float32(np.log(counts[1] / counts[0] * taken[0] / taken[1]))
    return network


def score_quality(docs: DataFrame, network: ByteNetwork, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, score, predicted, text_key`` of every row: the probability of good quality, and whether it is 0.5 or more.

    Null texts score like empty ones.  Equal texts score alike.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = [network.logits(part) for _, part in text_slices(batch.column("text"), SLICE_BYTES)]
            score = 1 / (1 + np.exp(-np.concatenate([np.zeros(0), *logits])))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(score), batch.column("text_key")], names=["doc_id", "score", "text_key"]
            )

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_key"))
    scored = rows.mapInArrow(scores, f"doc_id {id_type}, score double, text_key bigint")
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "text_key")
