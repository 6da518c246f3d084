"""Logistic regression on sparse word n-grams that predicts the licence family of a paragraph."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spanline.llm.arrays import (
    SortedHashes,
    lengths_to_offsets,
    ragged_to_binary,
    reduce_rows,
    offsets_to_row_indices,
    arrow_to_ragged,
)
from spanline.llm.words import extend_ngram_hashes, hash_words

UNKNOWN = "unknown"
_NGRAM_ORDER = 3
_EXAMPLES_PER_FAMILY = 400
_EPOCHS, _BATCH, _STEP, _DECAY = 6, 256, 1.0, 1e-5
# Lower-cases ASCII letters, keeps digits and non-ASCII bytes, and maps the rest to spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """A ragged array of word hashes, with one row per paragraph."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, paragraphs: pa.Array) -> "Words":
        """Tokenise on non-alphanumeric ASCII, normalising case and the spelling of "licence"."""
        data, offsets = arrow_to_ragged(paragraphs)
        normalized = (
            data.tobytes().translate(_NORMALIZATION_TABLE).replace(b"licenc", b"licens")
        )
        return cls(
            *hash_words(
                ragged_to_binary(np.frombuffer(normalized, "u1"), offsets).view(
                    pa.string()
                )
            )
        )

    @classmethod
    def stack(cls, rows: Sequence[np.ndarray]) -> "Words":
        return cls(
            np.concatenate(rows),
            lengths_to_offsets(np.array([len(row) for row in rows])),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]

    def ngrams(self, vocabulary: SortedHashes) -> tuple[np.ndarray, np.ndarray]:
        """Return the paragraph index and hash of every n-gram with no out-of-vocabulary words."""
        positions = np.flatnonzero(vocabulary.find(self.hashes) >= 0)
        words = self.hashes[positions]
        rows = offsets_to_row_indices(np.searchsorted(positions, self.offsets))
        has_next = np.append((np.diff(positions) == 1) & (np.diff(rows) == 0), False)
        by_order = [(rows, words)]
        grams = words
        end_indices = np.arange(len(words))
        for _ in range(1, _NGRAM_ORDER):
            can_extend = has_next[end_indices]
            end_indices = end_indices[can_extend] + 1
            grams = extend_ngram_hashes(grams[can_extend], words[end_indices])
            by_order.append((rows[end_indices], grams))
        return np.concatenate([r for r, _ in by_order]), np.concatenate(
            [g for _, g in by_order]
        )


class NoticeTemplates:
    """Word bigrams of known licence notices, used to measure their containment in a paragraph."""

    def __init__(self, notices: Mapping[str, Sequence[str]]) -> None:
        self.texts = [text for texts in notices.values() for text in texts]
        self.families = np.repeat(
            np.arange(len(notices)), list(map(len, notices.values()))
        )
        self.words = Words.of(pa.array(self.texts))
        bigrams = Words.stack(
            [np.unique(self._pairs(self.words[k])) for k in range(len(self.texts))]
        )
        unique_bigrams, bigram_indices = np.unique(bigrams.hashes, return_inverse=True)
        self.pairs = SortedHashes(unique_bigrams)

        # Down-weight bigrams common to many families, such as "under the"; they are uninformative.
        template_indices = offsets_to_row_indices(bigrams.offsets)
        n_families = np.bincount(
            np.unique([bigram_indices, self.families[template_indices]], axis=1)[0]
        )
        self.shares = np.zeros((len(unique_bigrams), len(self.texts)), np.float32)
        self.shares[bigram_indices, template_indices] = (
            n_families[bigram_indices] ** -0.5
        )
        self.shares /= np.maximum(self.shares.sum(axis=0), 1e-9)

    @staticmethod
    def _pairs(words: np.ndarray) -> np.ndarray:
        return extend_ngram_hashes(words[:-1], words[1:])

    def contained_in(self, words: np.ndarray) -> np.ndarray:
        """Return the weighted fraction of each template's bigrams that a paragraph contains."""
        bigram_indices = np.unique(self.pairs.find(self._pairs(words)))
        return self.shares[bigram_indices[bigram_indices >= 0]].sum(axis=0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _generate_training_examples(
    templates: NoticeTemplates, other_texts: Words, background: Words
) -> tuple[list, np.ndarray]:
    """Augment notices and other texts with surrounding background text and random word deletion."""
    rng = np.random.default_rng(0)
    unknown_label = templates.families.max() + 1
    negatives = [background[k] for k in range(len(background))]
    negatives = [
        words for words in negatives if templates.contained_in(words).max() < 0.5
    ]
    negatives += [other_texts[k] for k in range(len(other_texts))]

    def sample_context() -> np.ndarray:
        return negatives[rng.integers(len(negatives))][: rng.choice([0, 0, 4, 16, 128])]

    def augment(words: np.ndarray) -> np.ndarray:
        if len(words) > 8 and rng.random() < 0.2:
            words = np.delete(words, rng.integers(len(words)))
        return np.concatenate([sample_context(), words, sample_context()])

    rows, labels = [], []
    for family in range(unknown_label):
        template_indices = np.resize(
            np.flatnonzero(templates.families == family), _EXAMPLES_PER_FAMILY
        )
        rows += [augment(templates.words[k]) for k in template_indices]
        labels += [family] * len(template_indices)
    rows += negatives + [
        augment(other_texts[k % len(other_texts)])
        for k in range(2 * _EXAMPLES_PER_FAMILY)
    ]
    labels += [unknown_label] * (len(rows) - len(labels))
    order = rng.permutation(len(rows))
    return [rows[k] for k in order], np.array(labels)[order]


class LicenceModel:
    """Multinomial logistic regression over the families and ``UNKNOWN``, with its templates."""

    def __init__(
        self,
        notices: Mapping[str, Sequence[str]],
        other_texts: Sequence[str],
        background: pa.Array,
        false_acceptance_rate: float,
    ) -> None:
        """Fit on augmented notices, with other texts and corpus ``background`` as negatives.

        A fifth of the examples is held out to calibrate the softmax temperature and the threshold
        below which a prediction becomes unknown. The threshold is set so that the fraction of
        held-out negatives assigned a family is at most ``false_acceptance_rate``.
        """
        self.families = [*notices, UNKNOWN]
        self.templates = NoticeTemplates(notices)
        reference_words = Words.of(pa.array([*self.templates.texts, *other_texts]))
        self.vocabulary = SortedHashes(np.unique(reference_words.hashes))
        features = np.unique(reference_words.ngrams(self.vocabulary)[1])
        self.features = SortedHashes(features)
        self.weights = np.zeros((len(features), len(self.families)), np.float32)
        self.bias = np.zeros(len(self.families), np.float32)

        other_words = Words.of(pa.array(other_texts))
        rows, labels = _generate_training_examples(
            self.templates, other_words, Words.of(background)
        )
        n_held_out = len(rows) // 5
        self._fit(*self._sparse(Words.stack(rows[n_held_out:])), labels[n_held_out:])
        self.threshold = self._calibrate(
            Words.stack(rows[:n_held_out]), labels[:n_held_out], false_acceptance_rate
        )

    def _sparse(self, paragraphs: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature indices of each paragraph as a ragged array."""
        rows, grams = paragraphs.ngrams(self.vocabulary)
        features = self.features.find(grams)
        flat_indices = np.sort((rows * len(self.weights) + features)[features >= 0])
        rows, features = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(self.weights)
        )
        return features, np.searchsorted(rows, np.arange(len(paragraphs) + 1))

    def _logits(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return reduce_rows(np.add, self.weights[features], offsets) + self.bias

    def _fit(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> None:
        """Minimise the cross-entropy by AdaGrad on mini-batches."""
        accumulators = [np.full_like(self.weights, 1e-4), np.full_like(self.bias, 1e-4)]
        for start in list(range(0, len(labels), _BATCH)) * _EPOCHS:
            batch_offsets = offsets[start : start + _BATCH + 1]
            batch_labels = labels[start : start + _BATCH]
            batch_features = features[batch_offsets[0] : batch_offsets[-1]]
            batch_offsets = batch_offsets - batch_offsets[0]
            errors = _softmax(self._logits(batch_features, batch_offsets))
            errors[np.arange(len(batch_labels)), batch_labels] -= 1
            gradients = [_DECAY * self.weights, errors.sum(axis=0) / _BATCH]
            np.add.at(
                gradients[0],
                batch_features,
                errors[offsets_to_row_indices(batch_offsets)] / _BATCH,
            )
            for param, gradient, sum_squares in zip(
                (self.weights, self.bias), gradients, accumulators
            ):
                sum_squares += gradient**2
                param -= _STEP * gradient / np.sqrt(sum_squares)

    def _calibrate(
        self, paragraphs: Words, labels: np.ndarray, false_acceptance_rate: float
    ) -> float:
        logits = self._logits(*self._sparse(paragraphs))
        rows = np.arange(len(labels))
        temperature = max(
            np.geomspace(0.5, 4, 19).tolist(),
            key=lambda t: np.log(_softmax(logits / t)[rows, labels] + 1e-12).sum(),
        )
        self.weights /= temperature
        self.bias /= temperature
        is_unknown = labels == len(self.families) - 1
        negative_scores = _softmax(logits / temperature)[is_unknown, :-1].max(axis=1)
        return max(
            float(
                np.quantile(negative_scores, 1 - false_acceptance_rate, method="higher")
            ),
            0.25,
        )

    def classify(self, paragraphs: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each paragraph's predicted index in ``families`` and that class's probability."""
        probabilities = _softmax(self._logits(*self._sparse(paragraphs)))
        predictions = probabilities.argmax(axis=1)
        predictions[probabilities.max(axis=1) <= self.threshold] = (
            len(self.families) - 1
        )
        return predictions, probabilities[np.arange(len(predictions)), predictions]
