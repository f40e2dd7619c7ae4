"""A small convolutional text classifier (Kim, 2014) in NumPy.

A word vector is the sum of the embeddings of the hashed word and its stems. Convolution filters of several
widths are max-pooled over the whole text. A logistic output layer combines the pooled values with the
text length, since longer texts reach higher maxima by chance.

Max pooling passes gradients to few words, so a randomly initialized network learns rare words slowly.
As in Li et al. (2017), embeddings are therefore initialized from each feature's association with the label.
This evidence score goes in a dimension chosen by the feature's hash, so that several predictive words add up.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from martloom.llm.ragged import Ragged, hash_strings, run_starts, split_words

STEM_LENGTHS = (5, 7)
FEATURES_PER_WORD = 1 + len(STEM_LENGTHS)
KERNEL_WIDTHS = (1, 2, 3)

_EMBEDDING_DIM = 16
_FILTERS_PER_WIDTH = _EMBEDDING_DIM
_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_WINDOWS_PER_STEP = 8192
# The length feature saturates near this word count, so that length cannot outweigh strong evidence.
_LONG_TEXT_WORDS = 1000
_MIN_DOCUMENT_FREQUENCY = 3
# Prior log odds against a feature being associated with the label, since few features really are.
_SHRINKAGE = 7.0
_NEGLIGIBLE_WEIGHT = 0.01
_BATCH_SIZE = 32
# Small datasets train for extra epochs, up to this many steps or this many words, whichever comes first.
_MIN_STEPS = 300
_MIN_STEPS_WORD_BUDGET = 20_000_000
_WORD_DROPOUT = 0.1
_DENSE_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 0.2

# All filters are columns of one matrix sized for the widest kernel. The mask selects the rows each filter may use.
_KERNEL_MASK = np.repeat(np.arange(_MAX_KERNEL_WIDTH), _EMBEDDING_DIM)[
    :, None
] < np.repeat(KERNEL_WIDTHS, _FILTERS_PER_WIDTH)
_NORMALIZATION_TABLE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
).lower()
_UNICODE_PUNCTUATION = "«»‘’‚“”„…¡¿–—"


def hash_word_features(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text as vocabulary indices, and each word's 32-bit feature hashes. Ignores case and punctuation."""
    raw = Ragged.from_binary(texts)
    normalized = Ragged(
        np.frombuffer(raw.values.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
        raw.offsets,
    )
    word_ids, vocabulary = split_words(normalized.to_binary().view(pa.large_string()))
    vocabulary = pc.utf8_trim(pc.utf8_lower(vocabulary), _UNICODE_PUNCTUATION)
    features = [hash_strings(vocabulary)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
        features.append(
            hash_strings(stems.dictionary, seed=length)[stems.indices.to_numpy()]
        )
    return word_ids, np.column_stack(features).astype(np.uint32)


def _sliding_windows(vectors: np.ndarray) -> np.ndarray:
    """Return a matrix whose row ``i`` concatenates the ``_MAX_KERNEL_WIDTH`` word vectors starting at ``i``."""
    return np.ascontiguousarray(
        sliding_window_view(vectors.ravel(), _MAX_KERNEL_WIDTH * _EMBEDDING_DIM)[
            ::_EMBEDDING_DIM
        ]
    )


def _lookup_feature_indices(
    known_features: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Return each feature's index in the sorted ``known_features``, or ``len(known_features)`` if it is unknown."""
    indices = np.searchsorted(known_features, features)
    return np.where(
        np.append(known_features, 0)[indices] == features, indices, len(known_features)
    ).astype(np.int32)


@dataclass(frozen=True)
class ConvNet:
    """Model parameters. Only hash buckets updated in training have an embedding; the rest use the all-zero last row."""

    features: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def head(
        self, pooled: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and the predicted probability for each row of pooled filter outputs."""
        length_feature = -10 * np.tanh(word_counts / _LONG_TEXT_WORDS)
        hidden = np.column_stack(
            [np.maximum(pooled + self.filter_bias, 0), length_feature]
        )
        logits = (hidden * self.weights).sum(axis=1) + self.bias
        return hidden, 1 / (1 + np.exp(-np.clip(logits, -700, 700)))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each full text. Long texts are max-pooled in chunks."""
        word_ids, features = hash_word_features(texts)
        vectors = sum(
            self.embeddings.take(_lookup_feature_indices(self.features, column), axis=0)
            for column in features.T
        )
        vectors = np.vstack([vectors, self.embeddings[-1:]])
        # Pad after every text so that filters do not span two texts and an empty text still has one window.
        padded = np.insert(
            word_ids.values,
            np.repeat(word_ids.offsets[1:], _MAX_KERNEL_WIDTH),
            len(features),
        )
        starts = word_ids.offsets[:-1] + _MAX_KERNEL_WIDTH * np.arange(len(word_ids))
        bounds = np.column_stack([starts, starts + word_ids.lengths + 1]).ravel()
        pooled = np.zeros((self.filters.shape[1], len(bounds)), np.float32)
        for offset in range(0, bounds[-1], _WINDOWS_PER_STEP):
            outputs = (
                self.filters.T
                @ _sliding_windows(
                    vectors.take(
                        padded[offset:][: _WINDOWS_PER_STEP + _MAX_KERNEL_WIDTH - 1],
                        axis=0,
                    )
                ).T
            )
            segments = slice(
                np.searchsorted(bounds, offset, "right") - 1,
                np.searchsorted(bounds, offset + outputs.shape[1]),
            )
            chunk_max = np.maximum.reduceat(
                outputs, np.maximum(bounds[segments] - offset, 0), axis=1
            )
            pooled[:, segments] = np.maximum(pooled[:, segments], chunk_max)
        return self.head(np.ascontiguousarray(pooled[:, ::2].T), word_ids.lengths)[1]


def _document_frequencies(
    documents: Iterable[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and the number of documents that contain each."""
    values = Ragged.of([np.unique(document) for document in documents], np.uint8).values
    values.sort()
    starts = run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


def _evidence(feature_counts: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
    """Return each feature's log odds ratio, clipped at zero and weighted by the probability that it is not due to chance."""
    observed = np.maximum(
        [feature_counts, class_counts[:, None] - feature_counts], 0
    ) + (class_counts[:, None] + 1) / (class_counts.sum() + 2)
    expected = (
        observed.sum(axis=0)
        * observed.sum(axis=1, keepdims=True)
        / observed.sum(axis=(0, 1))
    )
    log_likelihood_ratio = (observed * np.log(observed / expected)).sum(axis=(0, 1))
    log_odds = np.log(observed[0] / observed[1])
    return np.float32(
        np.maximum(log_odds[1] - log_odds[0], 0)
        / (1 + np.exp(_SHRINKAGE - log_likelihood_ratio))
    )


class _Trainer:
    """Mini-batch gradient descent on the log loss: Adam for the dense weights, plain SGD for the embeddings.

    Learning rates decay linearly from twice their mean to zero, so that the last few batches do not skew the result.
    """

    def __init__(self, documents: list[np.ndarray], labels: np.ndarray, seed: int):
        """Take ownership of ``documents`` and replace its feature hashes with embedding indices in place."""
        self._random = np.random.default_rng(seed)
        self._documents = documents
        self._labels = labels
        features, doc_freq = _document_frequencies(documents)
        features = features[doc_freq >= _MIN_DOCUMENT_FREQUENCY]
        doc_freq = doc_freq[doc_freq >= _MIN_DOCUMENT_FREQUENCY]
        for doc_index, document in enumerate(documents):
            documents[doc_index] = _lookup_feature_indices(features, document)
        positive_indices, positive_doc_freq = _document_frequencies(
            compress(self._documents, labels)
        )
        counts = np.zeros((2, len(features) + 1), np.int64)
        counts[1, positive_indices] = positive_doc_freq
        counts[0, :-1] = doc_freq - counts[1, :-1]
        class_counts = np.bincount(labels, minlength=2)
        # Training uses leave-one-out evidence, to match what an unseen text gets. The last row uses the full counts.
        leave_one_out = ([1, 0], [0, 1], [0, 0])
        self._evidence = np.array(
            [
                _evidence(
                    (counts.T - held_out).T, np.maximum(class_counts - held_out, 0)
                )
                for held_out in leave_one_out
            ]
        )
        self._evidence[:, -1] = 0
        self._dimension = np.append(features % _EMBEDDING_DIM, 0).astype(np.int64)

        # Initialize rare features near zero, since random noise would let the network memorize individual texts.
        scales = 0.1 * np.minimum(1, np.append(doc_freq, 0) / 1000)
        embeddings = self._random.standard_normal(
            (len(scales), _EMBEDDING_DIM), np.float32
        )
        embeddings *= scales[:, None]
        filters = self._random.normal(0, 0.05, _KERNEL_MASK.shape)
        filters[:_EMBEDDING_DIM] = np.tile(np.eye(_EMBEDDING_DIM), len(KERNEL_WIDTHS))
        num_filters = _KERNEL_MASK.shape[1]
        prior = np.log((class_counts[1:] + 0.5) / (class_counts[:1] + 1))
        weights = np.append(np.full(num_filters, 0.1), 0)
        self._dense = [
            np.float32(param)
            for param in (filters * _KERNEL_MASK, np.zeros(num_filters), weights, prior)
        ]
        self._moments = [np.zeros((2, *param.shape)) for param in self._dense]
        self._net = ConvNet(features, embeddings, *self._dense)

    def _strongest_windows(self, doc_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding indices and word vectors of each filter's highest-activation window in a document."""
        indices = self._documents[doc_index]
        padding = np.full(
            (_MAX_KERNEL_WIDTH, FEATURES_PER_WORD), len(self._net.features)
        )
        indices = np.vstack(
            [
                indices.compress(
                    self._random.random(len(indices)) >= _WORD_DROPOUT, axis=0
                ),
                padding,
            ]
        )
        vectors = sum(self._net.embeddings.take(column, axis=0) for column in indices.T)
        for column in indices.T:
            vectors[np.arange(len(indices)), self._dimension[column]] += self._evidence[
                self._labels[doc_index]
            ][column]
        filters, chunk_argmax = self._net.filters, []
        for offset in range(0, len(indices) - _MAX_KERNEL_WIDTH + 1, _WINDOWS_PER_STEP):
            outputs = (
                filters.T
                @ _sliding_windows(
                    vectors[offset:][: _WINDOWS_PER_STEP + _MAX_KERNEL_WIDTH - 1]
                ).T
            )
            chunk_argmax.append(offset + outputs.argmax(axis=1))
        positions = np.array(chunk_argmax)[:, :, None] + np.arange(_MAX_KERNEL_WIDTH)
        windows = vectors[positions].reshape(len(chunk_argmax), filters.shape[1], -1)
        best = np.einsum("sfw,wf->sf", windows, filters).argmax(axis=0), np.arange(
            filters.shape[1]
        )
        return indices[positions[best]], windows[best]

    def _step(self, step: int, lr_scale: float, batch: np.ndarray) -> None:
        net = self._net
        indices, windows = map(
            np.array, zip(*map(self._strongest_windows, batch), strict=True)
        )
        word_counts = np.array([len(self._documents[doc_index]) for doc_index in batch])
        hidden, scores = net.head(
            np.einsum("bfw,wf->bf", windows, net.filters), word_counts
        )
        grad_logits = (scores - self._labels[batch]) / len(batch)
        grad_pooled = (grad_logits[:, None] * net.weights * (hidden > 0))[:, :-1]
        grad_words = (grad_pooled[:, :, None] * net.filters.T).reshape(
            *indices.shape[:3], 1, _EMBEDDING_DIM
        )
        np.subtract.at(
            net.embeddings,
            indices,
            np.float32(lr_scale * _EMBEDDING_LEARNING_RATE * grad_words),
        )
        net.embeddings[-1] = 0
        grad_filters = np.einsum("bfw,bf->wf", windows, grad_pooled) * _KERNEL_MASK
        gradients = (
            grad_filters,
            grad_pooled.sum(axis=0),
            grad_logits @ hidden,
            grad_logits.sum(keepdims=True),
        )
        for param, (first_moment, second_moment), gradient in zip(
            self._dense, self._moments, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                lr_scale
                * _DENSE_LEARNING_RATE
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )

    def run(self, epochs: int) -> ConvNet:
        num_docs = len(self._labels)
        words_per_step = 1 + sum(map(len, self._documents)) * _BATCH_SIZE // max(
            num_docs, _BATCH_SIZE
        )
        min_steps = min(_MIN_STEPS, _MIN_STEPS_WORD_BUDGET // words_per_step)
        num_steps = (
            max(min_steps, epochs * max(num_docs, _BATCH_SIZE) // _BATCH_SIZE)
            if num_docs
            else 0
        )
        for step in range(1, num_steps + 1):
            self._step(
                step,
                2 * (1 - step / num_steps),
                self._random.choice(
                    num_docs, min(num_docs, _BATCH_SIZE), replace=False
                ),
            )
        net = self._net
        net.embeddings[
            np.arange(len(self._dimension)), self._dimension
        ] += self._evidence[-1]
        used_indices = np.flatnonzero(
            np.abs(net.embeddings).max(axis=1) > _NEGLIGIBLE_WEIGHT
        )
        return replace(
            net,
            features=net.features[used_indices],
            embeddings=net.embeddings[[*used_indices, -1]],
        )


def fit(
    examples: Iterable[tuple[np.ndarray, int]], epochs: int = 3, seed: int = 0
) -> ConvNet:
    """Train on ``(document, label)`` pairs, with one row of ``hash_word_features`` hashes per word and a 0/1 label."""
    documents, labels = [], []
    for document, label in examples:
        documents.append(document)
        labels.append(label)
    return _Trainer(documents, np.array(labels, np.int8), seed).run(epochs)
