"""A quality classifier: a byte-level convolutional network written in numpy.

Learned filters slide over all bytes of a text. Each text is covered by chunks
that overlap by the filter width; the strongest response of each filter in each
chunk is averaged over the chunks, and a logistic unit turns the averages into
one probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewatch.llm.columns import Texts, blocks
from edgewatch.llm.storage import fold, sampled, text_session
from edgewatch.sources.tables import read_table

WIDTH = 4
FILTERS = 16
CHUNK_BYTES = 512
#: Most labelled documents that the network is trained on.
TRAINING_DOCUMENTS = 2_500
#: Longer texts are scored but not learned from, so that the training set is bounded.
TRAINING_BYTES = 1 << 18
STEPS = 900
_BATCH = 32
THRESHOLD = 0.3
_BLOCK = 1 << 18
_CHUNKS = 1024


class Network(NamedTuple):
    """The weights: of each filter for each byte at each place, and of the logistic unit."""

    filters: np.ndarray  # (place, byte, filter)
    bias: np.ndarray
    weight: np.ndarray
    offset: np.ndarray


class Responses(NamedTuple):
    """What a forward pass leaves for a backward pass."""

    data: np.ndarray
    response: np.ndarray
    chunk_start: np.ndarray
    chunk_row: np.ndarray
    peak: np.ndarray
    mean: np.ndarray
    score: np.ndarray


class Layout(NamedTuple):
    """Texts end to end with zero bytes between them, and the chunks that cover them."""

    data: np.ndarray
    barred: np.ndarray  # places where a filter would reach into the next text
    chunk_start: np.ndarray
    chunk_row: np.ndarray
    chunks: np.ndarray  # of each text


def lay_out(texts: Texts) -> Layout:
    """An empty text is a single zero byte, and zero bytes follow each end."""
    rows, sizes = len(texts), np.diff(texts.offsets)
    begin = texts.offsets[:-1] + np.arange(rows) * WIDTH
    data = np.zeros(int(sizes.sum()) + rows * WIDTH + WIDTH, np.uint8)
    data[np.arange(len(texts.data)) + np.repeat(np.arange(rows) * WIDTH, sizes)] = texts.data
    barred = (begin + sizes)[:, None] + np.arange(1, WIDTH)
    chunks = sizes // CHUNK_BYTES + 1
    row = np.repeat(np.arange(rows), chunks)
    number = np.arange(len(row)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    return Layout(data, barred.ravel(), begin[row] + number * CHUNK_BYTES, row, chunks)


def respond(laid: Layout, net: Network, low: int, high: int) -> np.ndarray:
    """The response of each filter at the places from ``low`` to ``high``."""
    response = net.filters[0][laid.data[low:high]]
    for place in range(1, WIDTH):
        response += net.filters[place][laid.data[low + place : high + place]]
    response[laid.barred[slice(*np.searchsorted(laid.barred, (low, high)))] - low] = -np.inf
    return response


def judge(laid: Layout, peak: np.ndarray, net: Network) -> tuple[np.ndarray, np.ndarray]:
    """Mean peaks and score of each text."""
    mean = np.add.reduceat(np.maximum(peak, 0), np.cumsum(laid.chunks) - laid.chunks, axis=0) / laid.chunks[:, None]
    return mean, 1 / (1 + np.exp(-np.clip(mean @ net.weight + net.offset, -30, 30)))


def forward(texts: Texts, net: Network) -> Responses:
    """Score each text and keep all responses, to learn from them."""
    laid = lay_out(texts)
    response = respond(laid, net, 0, len(laid.data) - WIDTH)
    peak = np.maximum.reduceat(response, laid.chunk_start, axis=0) + net.bias
    return Responses(laid.data, response, laid.chunk_start, laid.chunk_row, peak, *judge(laid, peak, net))


def scores(texts: Texts, net: Network) -> np.ndarray:
    """Score each text, a few chunks at a time: of a long text only the peaks are kept."""
    laid, peaks = lay_out(texts), []
    for first in range(0, len(laid.chunk_start), _CHUNKS):
        own = laid.chunk_start[first : first + _CHUNKS + 1]
        high = own[-1] if len(own) > _CHUNKS else len(laid.data) - WIDTH
        own = own[:_CHUNKS]
        peaks.append(np.maximum.reduceat(respond(laid, net, own[0], high), own - own[0], axis=0))
    return judge(laid, np.concatenate(peaks) + net.bias, net)[1]


def gradients(net: Network, seen: Responses, error: np.ndarray) -> Network:
    """The gradient of the log loss; ``error`` is score minus label, by text."""
    chunks = np.bincount(seen.chunk_row)
    flow = (error / chunks)[seen.chunk_row, None] * net.weight * (seen.peak > 0)
    chunk = np.repeat(np.arange(len(seen.chunk_start)), np.diff(np.append(seen.chunk_start, len(seen.response))))
    place, one = np.nonzero(seen.response == (seen.peak - net.bias)[chunk])
    at = np.full(seen.peak.shape, -1)
    at[chunk[place], one] = place  # of equal responses, the last
    hit, one = np.nonzero((at >= 0) & (flow != 0))
    filters = np.zeros_like(net.filters)
    for step in range(WIDTH):
        np.add.at(filters[step], (seen.data[at[hit, one] + step], one), flow[hit, one])
    return Network(filters, flow.sum(0), error @ seen.mean, error.sum(keepdims=True))


def train(texts: list[str | None], labels: np.ndarray, steps: int = STEPS, seed: int = 7) -> Network:
    """Fit a network by Adam on ``steps`` small batches of whole texts; without texts it stays random."""
    draw = np.random.default_rng(seed)
    net = Network(
        draw.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        draw.normal(0, 0.3, FILTERS).astype(np.float32),
        np.zeros(1, np.float32),
    )
    first, second = [np.zeros_like(x) for x in net], [np.zeros_like(x) for x in net]
    order = np.zeros(0, np.int64)
    for step in range(1, 1 + steps * bool(texts)):
        if not len(order):
            order = draw.permutation(len(texts))
        batch, order = order[:_BATCH], order[_BATCH:]
        seen = forward(Texts(pa.array([texts[n] for n in batch], pa.string())), net)
        rate = 0.02 * (1 - step / steps) + 0.001
        for n, slope in enumerate(gradients(net, seen, (seen.score - labels[batch]).astype(np.float32))):
            slope = slope / len(batch)
            first[n] = 0.9 * first[n] + 0.1 * slope
            second[n] = 0.99 * second[n] + 0.01 * slope**2
            net[n][...] -= rate * (first[n] / (1 - 0.9**step)) / (np.sqrt(second[n] / (1 - 0.99**step)) + 1e-7)
    return net


def score_quality(documents: DataFrame, net: Network, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id, ``score`` (higher: better) and ``predicted`` (1 from ``threshold`` on).

    A null text counts as empty; empty texts are scored as well. Repeated rows
    are scored one by one. Other columns are not read.
    """

    def rows(batches):
        for block in blocks(batches, size=_BLOCK):
            score = scores(Texts(block.column("text")), net).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, score double, predicted int"
    )


def learn_quality(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Network:
    """Train on at most ``limit`` documents of up to TRAINING_BYTES that ``labels`` (doc_id, quality) marks 0 or 1.

    If a document has several labels, the lowest counts. Without any label the
    network keeps its random start.
    """
    labels = labels.where("quality in (0, 1) and doc_id is not null")
    labels = sampled(labels.groupBy("doc_id").agg(F.min("quality").alias("_label")), limit)
    short = F.coalesce(F.octet_length("text"), F.lit(0)) <= TRAINING_BYTES
    chosen = documents.select("doc_id", "text").where(short).join(F.broadcast(labels), "doc_id").orderBy("doc_id", "text")
    rows = chosen.select("text", "_label").toArrow()  # bounded by the limit
    return train(rows["text"].to_pylist(), rows["_label"].to_numpy().astype(np.float32))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; one fifth of them is held out from learning."""
    documents = read_table(text_session(spark), data_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    net = learn_quality(documents, read_table(spark, data_dir, "labels").where(~held_out))
    return score_quality(documents, net).select("doc_id", held_out.alias("held_out"), "score", "predicted")
