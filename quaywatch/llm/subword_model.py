"""A text classifier over mean-pooled hashed subword embeddings (Joulin et al., 2017)."""

import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cache
from itertools import product

import numpy as np

MAX_SUBWORD_LENGTH = 4

# Letters and their marks lie within the first four Unicode planes.
_CODE_POINT_LIMIT = 0x40000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# The distinct hash buckets of a text's subwords, and the subword count per bucket.
Bag = tuple[np.ndarray, np.ndarray]


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a table mapping letters and marks to lowercase, and all other code points to 0."""
    table = np.zeros(0x110000, np.uint32)
    for character in map(chr, range(_CODE_POINT_LIMIT)):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table


def subword_bag(text: str, bucket_bits: int) -> Bag:
    """Hash each word's character n-grams up to length 4, counting word boundaries as characters.

    Returns an empty bag if the text contains no letters.
    """
    if not any(map(str.isalpha, text)):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    codes = _build_lowercase_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    )
    in_word = codes != 0
    hashes = codes * _HASH_MULTIPLIER
    is_valid = in_word
    ngram_hashes = [hashes.compress(is_valid)]
    for length in range(2, MAX_SUBWORD_LENGTH + 1):
        hashes = (
            (hashes ^ hashes >> 15)[:-1] + codes[length - 1 :] + length
        ) * _HASH_MULTIPLIER
        if length == 2:
            is_valid = in_word[:-1] | in_word[1:]
        else:
            is_valid = is_valid[:-1] & in_word[length - 2 : -1]
        ngram_hashes.append(hashes.compress(is_valid))
    return np.unique(
        np.concatenate(ngram_hashes) >> (32 - bucket_bits), return_counts=True
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SubwordModel:
    """A linear classifier over mean-pooled bucket embeddings, with calibrated logits.

    Mean pooling discards the subword count, so calibration scales logits by a factor that
    approaches `sharpness` for long texts and is half of that at `half_evidence` subwords.
    """

    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 16.0

    @classmethod
    def untrained(
        cls, bucket_bits: int, dim: int, n_classes: int, seed: int
    ) -> "SubwordModel":
        """Initialise a model with zero embeddings, so unseen subwords contribute no signal."""
        output = np.random.default_rng(seed).normal(0, dim**-0.5, (dim, n_classes))
        return cls(
            np.zeros((1 << bucket_bits, dim), np.float32), output.astype(np.float32)
        )

    def logits(self, bag: Bag) -> np.ndarray:
        """Return the uncalibrated score of each class, or all zeros for an empty bag."""
        buckets, counts = bag
        weights = (counts / max(counts.sum(), 1)).astype(np.float32)
        return weights @ self.embeddings.take(buckets, axis=0) @ self.output

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Convert each text's logits to calibrated probabilities, given its subword count."""
        scale = self.sharpness * subword_counts / (subword_counts + self.half_evidence)
        return _softmax(logits * scale[:, None])

    def descend(self, steps: Iterable[tuple[Bag, int, float]]) -> "SubwordModel":
        """Return a new model after one cross-entropy SGD step per (bag, label, learning rate)."""
        embeddings = self.embeddings.copy()
        output = self.output.copy()
        for (buckets, counts), label, learning_rate in steps:
            weights = (counts / counts.sum()).astype(np.float32)
            vectors = embeddings[buckets]
            hidden = weights @ vectors
            error = _softmax(hidden @ output)
            error[label] -= 1
            # Normalise the step so the update to the mean embedding is independent of text length.
            step = np.float32(learning_rate / (weights @ weights)) * (output @ error)
            embeddings[buckets] = vectors - np.outer(weights, step)
            output -= np.float32(learning_rate / (1 + hidden @ hidden)) * np.outer(
                hidden, error
            )
        return replace(self, embeddings=embeddings, output=output)

    def calibrated(
        self, logits: np.ndarray, subword_counts: np.ndarray, labels: np.ndarray
    ) -> "SubwordModel":
        """Return the model calibrated by grid search to maximise the likelihood of held-out texts.

        Targets are smoothed as in Platt scaling, so perfectly classified examples do not drive
        `sharpness` to infinity. Returns the model unchanged if there are too few examples.
        """
        n_examples, n_classes = logits.shape
        if n_examples < 5 * n_classes:
            return self
        smoothing = 1 / (n_examples + 2)
        targets = np.eye(n_classes)[labels] * (1 - smoothing) + smoothing / n_classes

        def loss(model: SubwordModel) -> float:
            return -(
                targets * np.log(model.probabilities(logits, subword_counts) + 1e-300)
            ).sum()

        grid = product(
            np.geomspace(1 / 8, 16, 29).tolist(), np.geomspace(1, 1024, 11).tolist()
        )
        return min(
            (replace(self, sharpness=s, half_evidence=h) for s, h in grid), key=loss
        )
