"""A convolutional text classifier in numpy (Kim, EMNLP 2014), over hashed word embeddings.

A word's vector is the sum of the hashed embeddings of the word and each of its stems, so the model
generalises to unseen inflections. Filters of several widths are convolved over the whole text,
followed by global max pooling and a logistic output layer.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from staylens.llm.boosting import sigmoid
from staylens.llm.ragged import (
    lengths_to_bounds,
    parent_indices,
    local_indices,
    run_bounds,
    is_run_start,
)
from staylens.llm.words import NON_ALPHANUMERIC, split_words, iter_text_slices

STEM_BYTES = (4, 6)
WORDS_PER_STEP = 2**13

# For the initial bucket attribution: each positive label is attributed to about two words and
# their stems, and a pseudocount shrinks the scores of rare buckets towards zero.
_ATTRIBUTION_PER_TEXT = 6
_NEGATIVE_PSEUDOCOUNT = 3
_ATTRIBUTION_ITERATIONS = 30

# Latin-1, general and CJK punctuation, which separates words as ASCII punctuation does.
_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 32-bit hash buckets of each lower-cased word and its stems, plus text bounds."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), _PUNCTUATION_PATTERN, " "
    )
    words = split_words(cleaned, NON_ALPHANUMERIC)
    buckets = [words.hashes() >> np.uint64(32), *map(words.hashes, STEM_BYTES)]
    return np.stack(buckets).astype(np.uint32), words.bounds


@dataclass
class ConvNet:
    """A text CNN with vocabulary ``buckets``. Out-of-vocabulary buckets share embedding row 0."""

    buckets: pd.Index
    embeddings: np.ndarray
    filters: list[np.ndarray]
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @property
    def widest(self) -> int:
        """The maximum filter width. Each filter bank has shape (width, count, embedding size)."""
        return max(map(len, self.filters))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text, treating nulls as empty."""
        buckets, bounds = hash_tokens(texts)
        pooled, _ = self.pool(*self.pad(self.rows_of(buckets), bounds))
        return sigmoid(self.margins(pooled).astype(np.float64))

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        """Map each bucket to its token ID, which is its row in the embedding table."""
        token_ids = self.buckets.get_indexer(buckets.ravel()) + 1
        return token_ids.astype(np.min_scalar_type(len(self.buckets))).reshape(
            buckets.shape
        )

    def pad(
        self, token_ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Right-pad each text with zeros so every filter fits and no window spans two texts."""
        padded = np.insert(token_ids, np.repeat(bounds[1:], self.widest), 0, axis=1)
        return padded, bounds + self.widest * np.arange(len(bounds))

    def vectors(self, token_ids: np.ndarray) -> np.ndarray:
        """Return word vectors by summing the embeddings of each word and its stems."""
        return self.embeddings.take(token_ids, axis=0).sum(axis=0)

    def pool(
        self, token_ids: np.ndarray, bounds: np.ndarray, locate: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return max-pooled activations per padded text and, if ``locate``, their argmax positions.

        Words are processed in chunks, so activation memory does not grow with text length.
        """
        pooled = np.full((len(bounds) - 1, len(self.weights)), -np.inf, np.float32)
        argmax = np.zeros(pooled.shape, np.int64)
        word_to_text = parent_indices(bounds)
        invalid_starts = (bounds[1:, None] - np.arange(self.widest - 1, 0, -1)).ravel()
        for start in range(0, bounds[-1] - self.widest + 1, WORDS_PER_STEP):
            conv_out = self._respond(
                token_ids[:, start : start + WORDS_PER_STEP + self.widest - 1]
            )
            stop = start + conv_out.shape[1]
            first, last = np.searchsorted(invalid_starts, [start, stop])
            conv_out[:, invalid_starts[first:last] - start] = -np.inf
            runs = run_bounds(word_to_text[start:stop])
            text_ids = word_to_text[start + runs[:-1]]
            chunk_max = np.maximum.reduceat(conv_out, runs[:-1], axis=1).T
            if locate:
                offsets = [
                    a + conv_out[:, a:b].argmax(axis=1) for a, b in zip(runs, runs[1:])
                ]
                is_new_max = chunk_max > pooled[text_ids]
                argmax[text_ids] = np.where(
                    is_new_max, start + np.array(offsets), argmax[text_ids]
                )
            pooled[text_ids] = np.maximum(pooled[text_ids], chunk_max)
        return np.maximum(pooled + self.filter_bias, 0), argmax

    def margins(self, pooled: np.ndarray) -> np.ndarray:
        """Return the log-odds of class 1."""
        return (pooled * self.weights).sum(axis=1) + self.bias

    def _respond(self, token_ids: np.ndarray) -> np.ndarray:
        """Apply every convolution filter at each position where the widest filter fits."""
        vectors = self.vectors(token_ids).T
        num_windows = vectors.shape[1] - self.widest + 1
        conv_out = np.empty(
            (len(self.filters), len(self.filters[0][0]), num_windows), np.float32
        )
        for bank_out, bank in zip(conv_out, self.filters):
            np.matmul(bank[0], vectors[:, :num_windows], out=bank_out)
            for shift in range(1, len(bank)):
                bank_out += bank[shift] @ vectors[:, shift : shift + num_windows]
        return conv_out.reshape(-1, num_windows)


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. Training is deterministic for a given config and input.

    ``dropout`` is the fraction of words and stems masked at each step to reduce overfitting.
    """

    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    embedding_size: int = 16
    max_buckets: int = 2**16 - 1
    steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 1.0
    dropout: float = 0.25
    seed: int = 0

    def fit(self, texts: pa.Array, labels: np.ndarray) -> ConvNet:
        """Train on binary labels using class-balanced mini-batches.

        If either class is missing, return a network that scores every text 0.5.
        """
        rng = np.random.default_rng(self.seed)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if not all(map(len, class_indices)):
            constant_net = self._start(np.empty(0, np.uint32), np.empty(0), rng)
            constant_net.weights[:], constant_net.bias[:] = 0, 0
            return constant_net
        net = self._start(*_build_vocabulary(texts, labels, self.max_buckets), rng)
        encoded = (
            (net.rows_of(buckets), np.diff(offsets))
            for buckets, offsets in _hash_text_slices(texts)
        )
        token_ids, lengths = map(np.hstack, zip(*encoded))
        bounds = lengths_to_bounds(lengths)
        optimiser = _Adam([*net.filters, net.filter_bias, net.weights, net.bias])
        for step in range(self.steps):
            batch = np.concatenate(
                [rng.choice(c, self.batch_size // 2) for c in class_indices]
            )
            batch_bounds = lengths_to_bounds(bounds[batch + 1] - bounds[batch])
            word_indices = bounds[batch][parent_indices(batch_bounds)] + local_indices(
                batch_bounds
            )
            keep_mask = rng.random((len(token_ids), len(word_indices))) >= self.dropout
            padded = net.pad(token_ids[:, word_indices] * keep_mask, batch_bounds)
            dense_grads, active_ids, embedding_grads = compute_gradients(
                net, *padded, labels[batch]
            )
            lr_decay = 1 - step / self.steps
            optimiser.step(dense_grads, lr_decay * self.learning_rate)
            np.subtract.at(
                net.embeddings,
                active_ids,
                lr_decay * self.embedding_rate * embedding_grads,
            )
            net.embeddings[0] = 0
        return net

    def _start(
        self, buckets: np.ndarray, attribution: np.ndarray, rng: np.random.Generator
    ) -> ConvNet:
        """Initialise weights randomly, except for one path from ``attribution`` to the output.

        Max pooling backpropagates only to the window with the highest activation. With purely
        random initialisation, a rare word in a long text would almost never receive a gradient.
        """

        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        num_filters = len(self.widths) * self.filters_per_width
        net = ConvNet(
            pd.Index(buckets),
            sample_normal(0.05, len(buckets) + 1, self.embedding_size),
            [
                sample_normal(0.2, w, self.filters_per_width, self.embedding_size)
                for w in self.widths
            ],
            np.zeros(num_filters, np.float32),
            sample_normal(0.3, num_filters),
            np.full(1, -3, np.float32),
        )
        net.embeddings[0], net.embeddings[1:, 0] = 0, 3 * attribution
        net.filters[0][:, 0] = 0
        net.filters[0][0, 0, 0], net.weights[0] = 2, 2
        return net


def compute_gradients(
    net: ConvNet, token_ids: np.ndarray, bounds: np.ndarray, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Compute the gradients of the mean logistic loss on padded texts.

    Return the dense gradients (filters, filter bias, output weights and bias), the token IDs in
    the windows selected by max pooling, and the embedding gradient for each of those IDs.
    """
    pooled, argmax = net.pool(token_ids, bounds, locate=True)
    errors = ((sigmoid(net.margins(pooled)) - labels) / len(labels)).astype(np.float32)
    conv_grads = errors[:, None] * net.weights * (pooled > 0)
    num_banks = len(net.filters)
    filter_grads = []
    active_ids = []
    embedding_grads = []
    for bank, grad, starts in zip(
        net.filters, np.hsplit(conv_grads, num_banks), np.hsplit(argmax, num_banks)
    ):
        window = token_ids[:, starts + np.arange(len(bank))[:, None, None]]
        filter_grads.append(np.einsum("tf,wtfe->wfe", grad, net.vectors(window)))
        word_grads = np.einsum("tf,wfe->wtfe", grad, bank).reshape(-1, bank.shape[2])
        active_ids.append(window.ravel())
        embedding_grads += [word_grads] * len(token_ids)
    dense_grads = [
        *filter_grads,
        conv_grads.sum(axis=0),
        errors @ pooled,
        errors.sum(keepdims=True),
    ]
    return dense_grads, np.concatenate(active_ids), np.concatenate(embedding_grads)


class _Adam:
    """Adam optimiser that updates parameters in place (Kingma and Ba, ICLR 2015)."""

    def __init__(self, parameters: list[np.ndarray]):
        self._moments = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._steps = 0

    def step(self, grads: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (parameter, first_moment, second_moment), grad in zip(self._moments, grads):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad * grad - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _hash_text_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (hash_tokens(texts[chunk]) for chunk in iter_text_slices(texts))


def _build_vocabulary(
    texts: pa.Array, labels: np.ndarray, max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top buckets and their attribution, ranked by attribution then document frequency.

    Buckets that occur in only one text are excluded, as they could only help memorise that text.
    """
    packed, text_offset = bytearray(), 0
    for buckets, bounds in _hash_text_slices(texts):
        text_ids = (text_offset + parent_indices(bounds)).astype(np.uint64)
        chunk_pairs = np.sort(
            (buckets.astype(np.uint64) << np.uint64(32) | text_ids).ravel()
        )
        packed += chunk_pairs[is_run_start(chunk_pairs)].tobytes()
        text_offset += len(bounds) - 1
    pairs = np.frombuffer(packed, np.uint64)
    pairs.sort()
    text_ids, buckets = pairs.view("<u4").reshape(-1, 2).T
    runs = run_bounds(buckets)
    doc_freq = np.diff(runs)
    is_positive = (labels == 1)[text_ids]
    positives = np.add.reduceat(is_positive, runs[:-1], dtype=np.int32)
    is_candidate = (positives > 1) & (positives > doc_freq * labels.mean())
    candidates = np.flatnonzero(is_positive & np.repeat(is_candidate, doc_freq))
    attribution = _estimate_attribution(
        text_ids[candidates], np.searchsorted(runs, candidates, "right") - 1, doc_freq
    )
    selected = np.lexsort((-doc_freq, -attribution.round(2)))[
        : min(max_buckets, (doc_freq > 1).sum())
    ]
    return buckets[runs[selected]], attribution[selected]


def _estimate_attribution(
    text_ids: np.ndarray, buckets: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    """Estimate each bucket's contribution to positive labels as a score from 0 to 1.

    ``text_ids`` and ``buckets`` list occurrences in positive texts, and ``spread`` is each bucket's
    overall document frequency. Each iteration divides a text's credit among its buckets in
    proportion to their current scores. This down-weights words that only co-occur with predictive
    ones, for example in a group of near-duplicates.
    """
    attribution = np.full(len(spread), 0.01)
    for _ in range(_ATTRIBUTION_ITERATIONS):
        shares = attribution[buckets] / (
            np.bincount(text_ids, attribution[buckets])[text_ids] + 0.01
        )
        credit = np.bincount(
            buckets, np.minimum(1, _ATTRIBUTION_PER_TEXT * shares), len(spread)
        )
        attribution = credit / (spread + _NEGATIVE_PSEUDOCOUNT)
    return attribution**2
