"""Text classifier using averaged subword embeddings (Joulin et al., "Bag of Tricks", 2017)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from blotter.llm.hashing import mix_bits, hash_windows, hash_words

NUM_CLASSES = 2

# Scales down the output layer's learning rate: every step updates it, but only a few embeddings.
OUTPUT_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class SubwordConfig:
    """N-gram sizes and bucket count for feature hashing."""

    bucket_bits: int = 18
    word_grams: tuple[int, ...] = (1, 2)
    character_grams: tuple[int, ...] = (2, 3, 4)

    def buckets(self, text: str) -> np.ndarray:
        """Return the hash bucket of every n-gram in the full text. The result is never empty.

        Two kinds of special token are added. One marks each repeated word bigram, since a mean
        over n-grams cannot capture repetition. The other is an end-of-text token that encodes
        the order of magnitude of the word count.
        """
        words = hash_words(text)
        characters = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        bigrams = np.sort(hash_windows(words, 2))
        special_tokens = np.ones(
            np.count_nonzero(bigrams[1:] == bigrams[:-1]) + 1, np.uint64
        )
        special_tokens[-1] = 2 + len(words).bit_length()
        hashes = [
            *(hash_windows(words, size) for size in self.word_grams),
            *(hash_windows(characters, size) for size in self.character_grams),
            mix_bits(special_tokens),
        ]
        return (np.concatenate(hashes) >> (64 - self.bucket_bits)).view(np.int64)


@dataclass
class SubwordModel:
    """One embedding per hash bucket, and a softmax layer over a document's mean embedding."""

    subwords: SubwordConfig
    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(
        cls, subwords: SubwordConfig, dimensions: int, seed: int
    ) -> "SubwordModel":
        """Create a model that predicts the same probability for every class."""
        weights = np.random.default_rng(seed).normal(size=(dimensions, NUM_CLASSES))
        output = (weights / np.linalg.norm(weights[:, 1] - weights[:, 0])).astype(
            np.float32
        )
        return cls(
            subwords,
            np.zeros((2**subwords.bucket_bits, dimensions), np.float32),
            output,
        )

    def bucket_log_odds(self) -> np.ndarray:
        """Return the log odds of label 1 for each bucket.

        Both layers are linear, so a text's log odds are the mean of these over its n-grams.
        """
        return self.embeddings @ (self.output[:, 1] - self.output[:, 0])

    def descend(
        self,
        texts: Sequence[str],
        labels: Sequence[int],
        learning_rates: np.ndarray,
        seed: int,
    ) -> None:
        """Run one stochastic gradient descent step per learning rate, shuffling texts each epoch."""
        examples = [self._shares(text) for text in texts]
        rng = np.random.default_rng(seed)
        epochs = (
            rng.permutation(len(texts))
            for _ in range(0, len(learning_rates), len(texts))
        )
        for i, lr in zip(np.concatenate(list(epochs)), learning_rates.tolist()):
            buckets, frequencies = examples[i]
            vectors = self.embeddings.take(buckets, axis=0)
            hidden = frequencies @ vectors
            logits = hidden @ self.output
            error = np.exp(logits - np.logaddexp.reduce(logits))
            error[labels[i]] -= 1
            # Divide by the squared norm so the mean embedding's update is independent of text length.
            step = (self.output @ error) * (lr / (frequencies @ frequencies))
            self.output -= (lr * OUTPUT_LEARNING_RATE) * np.outer(hidden, error)
            self.embeddings[buckets] = vectors - np.outer(frequencies, step)

    def _shares(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        buckets, counts = np.unique(
            self.subwords.buckets(text).astype(np.int32), return_counts=True
        )
        return buckets, (counts / counts.sum()).astype(np.float32)
