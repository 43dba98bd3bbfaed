"""Sentiment models kept as ONNX files, which Spark sends to every executor once.

Any file with the inputs ``input_ids`` and ``attention_mask`` and one output of
logits can take another's place. :func:`token_weight_model` writes a simple one:
the mean of a weight for each token, which is what a lexicon or a linear model
over tokens comes to.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from threadpulse.config import SENTIMENT_LABELS
from threadpulse.functions.scorers import OnnxSentimentScorer


def utf8_bytes(text: str) -> list[int]:
    """The simplest tokens: the bytes of a text."""
    return list(text.encode())


class ModelFileScorer(OnnxSentimentScorer):
    """Scores texts with a model file that was sent out by :func:`send_model`.

    ``tokenize`` turns a text into ids. Texts beyond ``max_tokens`` are cut there,
    or read to the end in windows with ``whole_texts``.
    """

    def __init__(self, model: Broadcast, tokenize: Callable[[str], list[int]] = utf8_bytes, max_tokens: int = 512,
                 whole_texts: bool = False, labels: Sequence[str] = SENTIMENT_LABELS):
        super().__init__("", "", labels, max_tokens)
        self.model, self.tokenize, self.whole_texts = model, tokenize, whole_texts

    def _load(self) -> None:
        if self._session is None:
            self._session = self._open(self.model.value)

    def _windows(self, text: str) -> list[list[int]]:
        ids = self.tokenize(text)
        ends = range(0, len(ids), self.max_tokens) if self.whole_texts and ids else [0]
        return [ids[at:at + self.max_tokens] for at in ends]


def send_model(spark: SparkSession, path: str) -> Broadcast:
    """Send a model file from any storage that Spark can open to all executors. ONNX files hold 2 GB at most."""
    content = spark.read.format("binaryFile").load(path).select("content").first()["content"]
    return spark.sparkContext.broadcast(bytes(content))


# ONNX files are protocol buffers: fields with a number, each a varint or a run of bytes.

def _number(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: int | str | bytes) -> bytes:
    if isinstance(value, int):
        return _number(number << 3) + _number(value)
    value = value.encode() if isinstance(value, str) else value
    return _number(number << 3 | 2) + _number(len(value)) + value


_INT64, _DOUBLE = 7, 11


def _tensor(name: str, values: np.ndarray) -> bytes:
    kind = _INT64 if values.dtype == np.int64 else _DOUBLE
    return b"".join(_field(1, d) for d in values.shape) + _field(2, kind) + _field(8, name) + _field(9, values.tobytes())


def _node(operation: str, inputs: Sequence[str], output: str, **attributes: int) -> bytes:
    integers = b"".join(_field(5, _field(1, k) + _field(3, v) + _field(20, 2)) for k, v in attributes.items())
    return b"".join(_field(1, i) for i in inputs) + _field(2, output) + _field(4, operation) + integers


def _value(name: str, kind: int, *shape: str) -> bytes:
    dimensions = b"".join(_field(1, _field(2, d)) for d in shape)
    return _field(1, name) + _field(2, _field(1, _field(1, kind) + _field(2, dimensions)))


def token_weight_model(weights: np.ndarray) -> bytes:
    """An ONNX file whose logits are the mean of ``weights[id]`` over a text's tokens, and zero without tokens."""
    nodes = [
        _node("Gather", ["weights", "input_ids"], "rows"),
        _node("Cast", ["attention_mask"], "mask", to=_DOUBLE),
        _node("Unsqueeze", ["mask", "last"], "column"),
        _node("Mul", ["rows", "column"], "counted"),
        _node("ReduceSum", ["counted", "tokens"], "total", keepdims=0),
        _node("ReduceSum", ["mask", "tokens"], "length", keepdims=1),
        _node("Max", ["length", "one"], "divisor"),
        _node("Div", ["total", "divisor"], "logits"),
    ]
    constants = {"weights": np.ascontiguousarray(weights, np.float64), "last": np.array([2]), "tokens": np.array([1]), "one": np.ones(1)}
    graph = (
        b"".join(_field(1, n) for n in nodes) + _field(2, "token weights")
        + b"".join(_field(5, _tensor(name, values)) for name, values in constants.items())
        + _field(11, _value("input_ids", _INT64, "texts", "tokens")) + _field(11, _value("attention_mask", _INT64, "texts", "tokens"))
        + _field(12, _value("logits", _DOUBLE, "texts", "labels"))
    )
    return _field(1, 8) + _field(7, graph) + _field(8, _field(1, "") + _field(2, 13))
