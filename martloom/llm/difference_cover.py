"""The difference-cover suffix sort DC3 (Kärkkäinen, Sanders and Burkhardt, 2006) for one shard of text."""

import numpy as np


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the keys and the 1-based dense rank of each key."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    is_new_key = np.ones(len(keys), bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_new_key[1:])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_new_key)
    return order, ranks


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by their first ``depth`` symbols. Symbols must be positive.

    Suffixes that share a prefix of that length are ordered arbitrarily, which limits the recursion to
    log3(depth) levels regardless of repeat length.
    """
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.zeros(size + 4, np.int64)
    text[:size] = symbols
    base = max(int(symbols.max()), size) + 2
    pairs = text[:-1] * base + text[1:]
    if base**3 >= 2**63:
        pairs = _sort_and_rank(pairs)[1]

    # Sort the sampled triples: those at positions 1 and 2 modulo 3. If needed, the mod-1 class ends with an
    # empty sentinel suffix, so that no comparison in the recursion continues into the mod-2 class.
    mod1_positions = np.arange(1, size + 1, 3)
    sample = np.concatenate([mod1_positions, np.arange(2, size, 3)])
    order, triple_ranks = _sort_and_rank(pairs[sample] * base + text[2:][sample])

    # Recurse on the triple ranks, unless they are already unique.
    if depth > 3 and triple_ranks[order[-1]] < len(sample):
        order = build_suffix_array(triple_ranks, -(-depth // 3))
    order = order[1:] if mod1_positions[-1] == size else order
    sorted_sample = sample[order]
    rank = np.zeros(size + 3, np.int64)
    rank[sorted_sample] = np.arange(1, len(sorted_sample) + 1)

    # Merge in the mod-0 suffixes. After skipping one or two symbols, any two suffixes are both in the sample.
    mod1_keys = text[:size] * base + rank[1 : size + 1]
    mod2_keys = pairs[:size] * base + rank[2 : size + 2]
    sorted_mod0 = 3 * np.argsort(mod1_keys[::3])
    is_mod1 = order < len(mod1_positions)
    insert_positions = np.searchsorted(
        mod1_keys[sorted_sample.compress(is_mod1)], mod1_keys[sorted_mod0]
    )
    insert_positions += np.searchsorted(
        mod2_keys[sorted_sample.compress(~is_mod1)], mod2_keys[sorted_mod0]
    )
    return np.insert(
        sorted_sample, np.maximum.accumulate(insert_positions), sorted_mod0
    )
