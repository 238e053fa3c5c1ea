"""Bounded Levenshtein distance check that runs in time linear in the string length."""


def shared_prefix(one: str, other: str) -> int:
    """Return the length of the longest common prefix of two strings."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if one[low:middle] == other[low:middle]
            else (low, middle - 1)
        )
    return low


def is_within_edit_distance(one: str, other: str, max_edits: int) -> bool:
    """Return whether at most ``max_edits`` insertions, deletions and substitutions turn one string into the other.

    Only the band of 2 * max_edits + 1 diagonals around the main diagonal matters. Each row of the band is stored as
    one bit vector per edit count (after Wu and Manber, 1992): bit ``max_edits + d`` of ``states[e]`` is set if the
    prefix of ``one`` read so far is within e edits of the prefix of ``other`` that is d characters longer.
    """
    length_diff = len(other) - len(one)
    if abs(length_diff) > max_edits:
        return False
    for _ in range(2):
        prefix_length = shared_prefix(one, other)
        one = one[prefix_length:][::-1]
        other = other[prefix_length:][::-1]

    band_width = 2 * max_edits + 1
    padded = [None] * max_edits + list(other)
    states = [((2 << edits) - 1) << max_edits for edits in range(max_edits + 1)]
    for row, char in enumerate(one):
        match_mask = sum(
            1 << bit
            for bit, other_char in enumerate(padded[row : row + band_width])
            if other_char == char
        )
        edit_mask = 0
        for edits, prev_state in enumerate(states):
            states[edits] = new_state = prev_state & match_mask | edit_mask
            edit_mask = prev_state | prev_state >> 1 | new_state << 1
        if not states[max_edits]:
            return False
    return bool(states[max_edits] >> (max_edits + length_diff) & 1)
