"""Text scorers that run inside Spark tasks on Arrow batches of raw text.

A scorer maps a list of texts to a float matrix of logits, one column per
label. Scorers are built once per task by a picklable factory (a class with
no heavy state until first use), so a model is loaded once per Python worker
rather than once per row.

``LexiconSentimentScorer`` is a deterministic stand-in for a pretrained
three-class model: it counts polarity words over the whole text, flipping a
word's polarity after a negation. ``OnnxSentimentScorer`` adapts an exported
transformer (ONNX graph plus a ``tokenizers`` JSON file); long texts are
scored in consecutive windows of the model's length and the window logits are
averaged with token-count weights, so the whole text is read.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

from threadpulse.config import SENTIMENT_LABELS

#: Windows that a model reads at once.
WINDOWS_PER_RUN = 64

# Polarity words of the lexicon stand-in, in alphabetical order.
POSITIVE_WORDS = (
    "amazing", "awesome", "best", "brilliant", "excellent", "fantastic", "glad", "good",
    "great", "happy", "helpful", "love", "nice", "perfect", "thanks", "wonderful",
)
NEGATIVE_WORDS = (
    "angry", "awful", "bad", "hate", "horrible", "idiot", "sad", "stupid",
    "terrible", "useless", "worst", "wrong",
)
# Words that flip the polarity of the next word.
NEGATIONS = ("never", "no", "not")

# Emotion words of the many-label stand-in: each label with its cue words.
EMOTION_WORDS = {
    "anger": ("angry", "hate", "idiot", "stupid"),
    "disgust": ("awful", "horrible", "terrible"),
    "fear": ("afraid", "scared", "worried"),
    "gratitude": ("thanks", "thank"),
    "joy": ("amazing", "awesome", "glad", "great", "happy"),
    "love": ("love",),
    "sadness": ("sad", "worst", "wrong"),
    "surprise": ("surprised", "wow"),
}

_TOKEN = re.compile(r"[a-z']+")


def _tokens(text: str | None) -> list[str]:
    return _TOKEN.findall(text.lower()) if text else []


class LexiconSentimentScorer:
    """Three-class logits (negative, neutral, positive) from word counts."""

    labels = SENTIMENT_LABELS

    def __init__(self, positive: Sequence[str] = POSITIVE_WORDS,
                 negative: Sequence[str] = NEGATIVE_WORDS,
                 negations: Sequence[str] = NEGATIONS):
        self.positive = frozenset(positive)
        self.negative = frozenset(negative)
        self.negations = frozenset(negations)

    def polarity_counts(self, text: str | None) -> tuple[int, int]:
        pos = neg = 0
        flip = False
        for tok in _tokens(text):
            if tok in self.negations:
                flip = True
                continue
            hit = 1 if tok in self.positive else -1 if tok in self.negative else 0
            if hit:
                if flip:
                    hit = -hit
                pos += hit > 0
                neg += hit < 0
            flip = False
        return pos, neg

    def __call__(self, texts: Sequence[str | None]) -> np.ndarray:
        counts = np.array([self.polarity_counts(t) for t in texts], dtype=float).reshape(-1, 2)
        pos, neg = counts[:, 0], counts[:, 1]
        return np.stack([neg - 0.5 * pos, 1.0 - 0.5 * (pos + neg), pos - 0.5 * neg], axis=1)


class LexiconEmotionScorer:
    """Many-label logits: cue-word counts per emotion label."""

    def __init__(self, emotions: dict[str, Sequence[str]] | None = None):
        emotions = emotions or EMOTION_WORDS
        self.labels = tuple(sorted(emotions))
        self.cues = {label: frozenset(emotions[label]) for label in self.labels}

    def __call__(self, texts: Sequence[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), len(self.labels)))
        for i, text in enumerate(texts):
            toks = _tokens(text)
            for j, label in enumerate(self.labels):
                cues = self.cues[label]
                out[i, j] = sum(t in cues for t in toks)
        return out


class OnnxSentimentScorer:
    """Adapter for an exported sequence classifier: ``input_ids`` and
    ``attention_mask`` in, logits out. Requires onnxruntime and tokenizers."""

    def __init__(self, model_path: str, tokenizer_path: str,
                 labels: Sequence[str] = SENTIMENT_LABELS, max_tokens: int = 512):
        self.model_path = model_path
        self.tokenizer_path = tokenizer_path
        self.labels = tuple(labels)
        self.max_tokens = max_tokens
        self._session = None
        self._tokenizer = None

    def _load(self):
        if self._session is None:
            self._session = self._open(self.model_path)
            self._load_tokenizer()

    @staticmethod
    def _open(model: str | bytes):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1  # a task has one core
        return onnxruntime.InferenceSession(model, options, providers=["CPUExecutionProvider"])

    def _load_tokenizer(self):
        if self._tokenizer is None:
            from tokenizers import Tokenizer

            self._tokenizer = Tokenizer.from_file(self.tokenizer_path)
            self._tokenizer.no_truncation()  # a saved limit would cut the text before it is windowed
            self._tokenizer.no_padding()

    def __getstate__(self):
        state = dict(self.__dict__)
        state["_session"] = state["_tokenizer"] = None
        return state

    def _windows(self, text: str) -> list[list[int]]:
        """The ids of the whole text in runs the model can take, each with the
        special tokens that the tokenizer puts around a text."""
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        around = self._tokenizer.encode("", add_special_tokens=True).ids
        before = around[:(len(around) + 1) // 2]
        after = around[len(before):]
        size = max(1, self.max_tokens - len(around))
        return [before + ids[i:i + size] + after for i in range(0, max(len(ids), 1), size)]

    def _logits(self, windows: list[list[int]]) -> np.ndarray:
        """Logits of each window. Windows of similar length are run together, so little is padded."""
        out = np.zeros((len(windows), len(self.labels)))
        order = sorted(range(len(windows)), key=lambda k: len(windows[k]))
        for at in range(0, len(order), WINDOWS_PER_RUN):
            taken = order[at:at + WINDOWS_PER_RUN]
            batch = np.zeros((len(taken), max(1, len(windows[taken[-1]]))), dtype=np.int64)
            mask = np.zeros_like(batch)
            for row, k in enumerate(taken):
                batch[row, :len(windows[k])] = windows[k]
                mask[row, :len(windows[k])] = 1
            out[taken] = self._session.run(None, {"input_ids": batch, "attention_mask": mask})[0]
        return out

    def __call__(self, texts: Sequence[str | None]) -> np.ndarray:
        """Logits of each text; equal texts are scored once."""
        self._load()
        places = {text: k for k, text in enumerate(dict.fromkeys(t or "" for t in texts))}
        windows, owners = [], []
        for text, k in places.items():
            found = self._windows(text)
            windows += found
            owners += [k] * len(found)
        weights = np.array([max(len(w), 1) for w in windows], dtype=float)
        total = np.zeros((len(places), len(self.labels)))
        np.add.at(total, owners, self._logits(windows) * weights[:, None])
        total /= np.bincount(owners, weights, len(places))[:, None]
        return total[[places[t or ""] for t in texts]]
