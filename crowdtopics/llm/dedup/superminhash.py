"""SuperMinHash signatures (Ertl, "SuperMinHash: A New Minwise Hashing Algorithm", 2017).

Standard MinHash gives an element an independent value for each of the m slots. Here an element seeds a
permutation of the slots, and its value for the slot of rank ``j`` is ``j + u``, with ``u`` uniform in [0, 1).
Two sets still match in a slot with probability equal to their Jaccard similarity, but because no element
has low values in many slots, the estimate has as little as half the variance. Once every slot is filled,
later ranks cannot lower any minimum, so a set terminates early; large sets finish after rank 0.
"""

from __future__ import annotations

import numpy as np

from crowdtopics.llm.arrays import GOLDEN_GAMMA, mix64
from crowdtopics.llm.dedup.shingles import ShingleSets

EMPTY = np.iinfo(np.uint64).max
_FRACTION_BITS = 32


def draw_values_and_swaps(
    elements: np.ndarray, rank: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's fixed-point value and Fisher-Yates swap index at ``rank``."""
    random_bits = mix64(elements + np.uint64((rank + 1) * int(GOLDEN_GAMMA) % 2**64))
    values = (random_bits & (2**_FRACTION_BITS - 1)) | (rank << _FRACTION_BITS)
    return values, rank + (
        ((random_bits >> _FRACTION_BITS) * (n_slots - rank)) >> _FRACTION_BITS
    ).view(np.int64)


def compute_signatures(shingle_sets: ShingleSets, n_slots: int) -> np.ndarray:
    """Compute a signature of ``n_slots`` minima per set. Each rank is vectorized across all unfinished sets."""
    sizes = shingle_sets.sizes
    signatures = np.full((len(sizes), n_slots), EMPTY, np.uint64)
    elements = shingle_sets.values
    row_offsets = np.repeat(np.arange(len(sizes)) * n_slots, sizes)
    values, swap_indices = draw_values_and_swaps(elements, 0, n_slots)
    np.minimum.at(signatures.ravel(), row_offsets + swap_indices, values)

    # Materialize permutations only for elements of sets that continue past rank 0.
    unfinished = (signatures == EMPTY).any(axis=1)
    active = np.repeat(unfinished, sizes)
    elements = elements[active]
    row_offsets = row_offsets[active]
    pending_sets = np.flatnonzero(unfinished & (sizes > 0))
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1)), len(elements)
    )
    perm_offsets = np.arange(len(elements)) * n_slots
    permutations[perm_offsets + swap_indices[active]] = 0

    for rank in range(1, n_slots):
        if not len(pending_sets):
            break
        values, swap_indices = draw_values_and_swaps(elements, rank, n_slots)
        np.minimum.at(
            signatures.ravel(),
            row_offsets + permutations[perm_offsets + swap_indices],
            values,
        )
        permutations[perm_offsets + swap_indices] = permutations[perm_offsets + rank]
        unfinished = (signatures[pending_sets] == EMPTY).any(axis=1)
        active = np.repeat(unfinished, sizes[pending_sets])
        elements = elements[active]
        row_offsets = row_offsets[active]
        perm_offsets = perm_offsets[active]
        pending_sets = pending_sets[unfinished]
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute LSH bucket keys by hashing each band of consecutive slots with its band index."""
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for slot_values in signatures.reshape(len(signatures), n_bands, -1).transpose(
        2, 0, 1
    ):
        keys = mix64(keys + slot_values)
    return keys
