"""Banded alignment of two word sequences."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import compress, count
from operator import ne

# Number of alignment matrix rows packed into one integer bit vector.
STRIPE_ROWS = 512


def are_similar(one: Sequence, other: Sequence, similarity: float) -> bool:
    """Check exactly whether 1 - Levenshtein distance / longer length is at least ``similarity``.

    Most near-duplicates align within a narrow band, so that is tried first. A pair is rejected only
    if it shares too few words, or once the band is wide enough to cover all allowed edits.
    """
    max_edits = int((1 - similarity) * max(len(one), len(other)) + 1e-9)
    max_band = (max_edits - abs(len(one) - len(other))) // 2
    if max_band < 0:
        return False
    shorter, longer = sorted(_strip_common_affixes(one, other), key=len)
    if len(longer) - _count_common_items(shorter, longer) > max_edits:
        return False
    band = STRIPE_ROWS // 2
    while banded_edit_distance(longer, shorter, min(band, max_band)) > max_edits:
        if band >= max_band:
            return False
        band *= 8
    return True


def banded_edit_distance(
    one: Sequence, other: Sequence, band: int, stripe_rows: int = STRIPE_ROWS
) -> int:
    """Return an upper bound on the edit distance, exact if an optimal alignment fits the band.

    The band allows a deviation of ``band`` diagonals. The matrix is filled in stripes of rows, each
    covering only the columns that intersect the band. Time is O(length * band), memory O(length).
    """
    lower_band, upper_band = (
        max(excess, 0) + band
        for excess in (len(one) - len(other), len(other) - len(one))
    )
    # The last completed row, stored as its value at ``base_col`` and the deltas between columns.
    base, base_col, deltas = 0, 0, [1] * len(other)
    for row_start in range(0, len(one), stripe_rows):
        rows = one[row_start : row_start + stripe_rows]
        start = max(row_start - lower_band, 0)
        stop = row_start + len(rows) + upper_band
        base = base + sum(deltas[base_col:start]) + len(rows)
        base_col = start
        deltas[start:stop] = _compute_stripe_deltas(
            rows, other[start:stop], deltas[start:stop]
        )
    return base + sum(deltas[base_col:])


def _compute_stripe_deltas(
    rows: Sequence, columns: Sequence, top_deltas: list[int]
) -> list[int]:
    """Compute a stripe's bottom deltas from its top deltas by Myers' bit-vector algorithm (1999).

    ``vp``/``vn`` and ``hp``/``hn`` mark positive/negative vertical and horizontal deltas, and
    ``d0`` marks zero diagonal deltas.
    """
    match_masks = defaultdict(int)
    for row, item in enumerate(rows):
        match_masks[item] |= 1 << row
    row_mask = (1 << len(rows)) - 1
    last_row_bit = 1 << (len(rows) - 1)
    vp, vn, bottom_deltas = row_mask, 0, []
    for item, delta in zip(columns, top_deltas):
        zero_cost = match_masks[item] | vn | (delta < 0)
        d0 = (((zero_cost & vp) + vp) ^ vp) | zero_cost
        hp, hn = vn | (row_mask ^ (d0 | vp)), vp & d0
        bottom_deltas.append(1 if hp & last_row_bit else -1 if hn & last_row_bit else 0)
        hp = hp << 1 | (delta > 0)
        hn = hn << 1 | (delta < 0)
        vp = (hn | (row_mask ^ (d0 | hp))) & row_mask
        vn = hp & d0 & row_mask
    return bottom_deltas


def _count_common_items(one: Sequence, other: Sequence) -> int:
    """Return the size of the multiset intersection of two sequences."""
    left_counts = Counter(one)
    right_counts = Counter(other)
    return sum(
        min(left_counts[k], right_counts[k])
        for k in left_counts.keys() & right_counts.keys()
    )


def _strip_common_affixes(one: Sequence, other: Sequence) -> tuple[Sequence, Sequence]:
    """Strip the common prefix and suffix, which do not affect the edit distance."""
    for _ in range(2):
        prefix_len = next(
            compress(count(), map(ne, one, other)), min(len(one), len(other))
        )
        one = one[prefix_len:][::-1]
        other = other[prefix_len:][::-1]
    return one, other
