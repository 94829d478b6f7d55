"""Order MinHash, a sketch for edit similarity by Marçais et al. (Bioinformatics, 2019)."""

from dataclasses import dataclass

import numpy as np

from blotter.llm.hashing import GOLDEN, mix_bits, hash_windows

# Maximum number of ranks computed per batch, which bounds memory usage for very long texts.
MAX_CELLS = 2**18


@dataclass(frozen=True)
class OrderMinHash:
    """A sketch of ``slots`` hashes, each combining the ``picks`` lowest-ranked k-mers in text order.

    A k-mer is a sequence of ``shingle`` words labelled with its occurrence number. Two texts match
    in a slot only if they have the same lowest-ranked k-mers in the same order, so unlike plain
    MinHash the sketch is sensitive to both repetition and reordering.
    """

    shingle: int = 5
    picks: int = 2
    slots: int = 48

    def sketch(self, word_hashes: np.ndarray) -> np.ndarray:
        """Compute a text's sketch slots. A text shorter than ``shingle`` is a single k-mer."""
        kmers = self.labelled_kmers(word_hashes)
        salts = mix_bits(np.arange(1, self.slots + 1, dtype=np.uint64) * GOLDEN) | 1
        batch_size = max(MAX_CELLS // len(kmers), 1)
        salt_batches = (
            salts[start : start + batch_size]
            for start in range(0, self.slots, batch_size)
        )
        positions = np.concatenate(
            [self._lowest(np.outer(batch, kmers)) for batch in salt_batches]
        )
        slots = salts
        for selected_kmers in kmers[np.sort(positions, axis=1)].T:
            slots = mix_bits(slots + selected_kmers)
        return slots.view(np.int64)

    def labelled_kmers(self, word_hashes: np.ndarray) -> np.ndarray:
        """Hash each k-mer with its occurrence number, in text order. The result is never empty."""
        kmers = hash_windows(word_hashes, min(self.shingle, len(word_hashes)))
        order = np.argsort(kmers, kind="stable")
        sorted_kmers = kmers[order]
        indices = np.arange(len(kmers))
        run_starts = np.maximum.accumulate(
            np.where(np.r_[True, sorted_kmers[1:] != sorted_kmers[:-1]], indices, 0)
        )
        kmers[order] += (indices - run_starts).astype(np.uint64)
        return mix_bits(kmers)

    def _lowest(self, ranks: np.ndarray) -> np.ndarray:
        """Return the indices of the ``picks`` lowest values in each row of ``ranks``."""
        row_indices = np.arange(len(ranks))
        positions = np.empty((len(ranks), self.picks), np.int64)
        for i in range(self.picks):
            positions[:, i] = ranks.argmin(axis=1)
            ranks[row_indices, positions[:, i]] = 2**64 - 1
        return positions
