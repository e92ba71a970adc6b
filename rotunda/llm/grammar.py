"""Re-Pair: compress a sequence of ids by replacing frequent pairs with new symbols.

See Larsson and Moffat, "Off-Line Dictionary-Based Compression", 2000. The original algorithm
replaces only the most frequent pair at each step. Here, each pass replaces every occurrence that is
more frequent than the two pairs it overlaps, so a million ids need a few dozen vectorized passes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rotunda.llm.arrays import (
    GOLDEN_GAMMA,
    representative_indices,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar and the compressed ``sequence`` that it encodes.

    Symbols below ``first_rule`` are terminals (ids). Symbol ``first_rule + n`` expands to the pair
    ``rules[n]``, and ``lengths[n]`` is the number of ids in its full expansion.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the rules that overlap that range."""
        symbol_lengths = np.concatenate(
            [np.ones(self.first_rule, np.int32), self.lengths]
        )
        positions = lengths_to_offsets(symbol_lengths[self.sequence]) - start
        ids = np.empty(stop - start, np.uint32)
        in_range = slice(
            np.searchsorted(positions, 0, "right") - 1,
            np.searchsorted(positions, len(ids)),
        )
        symbols = self.sequence[in_range]
        positions = positions[:-1][in_range]
        while len(symbols) and len(ids):
            # A nonterminal written here is later overwritten by the first id of its expansion.
            ids[np.maximum(positions, 0)] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.first_rule)
            symbols = self.rules.take(
                symbols[nonterminal_idx] - self.first_rule, axis=0
            ).ravel()
            positions = np.repeat(positions[nonterminal_idx], 2)
            positions[1::2] += symbol_lengths[symbols[::2]]
            if len(symbols):
                in_range = slice(
                    int(positions[1] <= 0),
                    len(positions) - int(positions[-1] >= len(ids)),
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
        return ids


def compress(ids: np.ndarray, min_count: int = 4) -> Grammar:
    """Replace pairs that occur at least ``min_count`` times with rules until a pass finds none."""
    symbols = ids.astype("<i4")
    first_rule = int(symbols.max(initial=0)) + 1
    rules = np.empty(0, "<u8")
    symbol_lengths = np.ones(first_rule + len(symbols), np.int32)
    # Each symbol overwrites the first and last id of its expansion in place. Nothing has to be
    # shifted, and a pair can be read as the eight bytes at the position where its left symbol ends.
    is_active = np.ones(len(symbols), bool)
    pair_view = np.ndarray(len(is_active[:-1]), "<u8", symbols, strides=4)
    keep_mask = is_active.copy()
    while len(positions := np.flatnonzero(is_active[:-1])):
        pairs = pair_view[positions]
        frequent_pairs, ranks = _rank_frequent_pairs(
            pairs, positions, symbol_lengths, min_count
        )
        selected = _select_nonoverlapping_pairs(
            positions, symbol_lengths.take(_unpack_pairs(pairs)[:, 1]), ranks
        )
        selected_ranks = ranks.take(selected).astype(np.intp)

        rule_idx = _lookup_rule_indices(frequent_pairs, rules)
        is_new = (rule_idx < 0) & (
            np.bincount(selected_ranks, minlength=len(frequent_pairs))
            >= max(min_count, 1)
        )
        new_rules = frequent_pairs[is_new]
        rule_idx[is_new] = len(rules) + np.arange(len(new_rules))
        symbol_lengths[first_rule + rule_idx[is_new]] = np.add(
            *symbol_lengths.take(_unpack_pairs(new_rules).T)
        )
        rules = np.concatenate([rules, new_rules])

        rule_idx = rule_idx.take(selected_ranks)
        replaced = np.flatnonzero(rule_idx >= 0)
        merge_pos = positions.take(selected.take(replaced))
        merged = rule_idx.take(replaced) + first_rule
        prev_end = merge_pos - symbol_lengths.take(symbols.take(merge_pos))
        pair_end = merge_pos + symbol_lengths.take(symbols[1:].take(merge_pos))
        symbols[prev_end + 1], symbols[pair_end], keep_mask[1:][merge_pos] = (
            merged,
            merged,
            False,
        )
        # A position with an infrequent pair is recounted only if one of its symbols is replaced.
        (
            is_active[positions],
            is_active[prev_end],
            is_active[pair_end],
            is_active[merge_pos],
        ) = (ranks >= 0, True, True, False)
    rule_lengths = symbol_lengths[first_rule : first_rule + len(rules)].copy()
    return Grammar(
        first_rule,
        _unpack_pairs(rules),
        rule_lengths,
        symbols.take(np.flatnonzero(keep_mask)),
    )


def _unpack_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs.view("<i4").reshape(-1, 2)


def _rank_frequent_pairs(
    pairs: np.ndarray, positions: np.ndarray, symbol_lengths: np.ndarray, min_count: int
):
    """Return the distinct frequent pairs by ascending count, and each position's rank or -1.

    Ties are broken by a collision-free hash, so a long repeat shrinks along its whole length at once.
    """
    left, right = _unpack_pairs(pairs).T
    representatives = representative_indices(pairs)
    # In a run of one symbol, every second pair overlaps its neighbours and is not counted.
    repeat_idx = np.flatnonzero(left == right)
    run_offsets = concat_ranges(
        0,
        find_runs(
            positions[repeat_idx]
            - lengths_to_offsets(symbol_lengths[left[repeat_idx]])[:-1]
        )[1],
    )
    overlapping = repeat_idx[run_offsets % 2 == 1]
    representatives[overlapping] = len(pairs)
    counts = np.bincount(representatives, minlength=len(pairs) + 1)
    counts[-1] = 0
    frequent_idx = np.flatnonzero(counts >= max(min_count, 1))
    tiebreaker = frequent_idx.astype(np.uint32) * np.uint32(GOLDEN_GAMMA >> 32)
    frequent_idx = frequent_idx.take(
        np.argsort(counts.take(frequent_idx) << 32 | tiebreaker)
    )
    ranks = np.full(len(counts), -1, np.min_scalar_type(-len(frequent_idx) - 1))
    ranks[frequent_idx] = np.arange(len(frequent_idx))
    return pairs.take(frequent_idx), ranks.take(representatives)


def _select_nonoverlapping_pairs(
    positions: np.ndarray, right_lengths: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the indices of the frequent pairs that outrank the pairs they overlap.

    ``right_lengths`` holds the length of each pair's right symbol, i.e. the distance to the next pair.
    """
    overlaps_next = np.diff(positions) == right_lengths[:-1]
    outranks_next = ranks[:-1] > ranks[1:]
    is_rejected = ranks < 0
    is_rejected[:-1] |= overlaps_next & ~outranks_next
    is_rejected[1:] |= overlaps_next & outranks_next
    return np.flatnonzero(~is_rejected)


def _lookup_rule_indices(pairs: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """Return the rule index of each distinct pair, or -1 if it has no rule."""
    pair_idx = pc.index_in(pa.array(rules), pa.array(pairs))
    rule_idx = np.full(len(pairs), -1, np.int32)
    rule_idx[pair_idx.drop_null().to_numpy()] = pc.indices_nonzero(
        pair_idx.is_valid()
    ).to_numpy()
    return rule_idx
