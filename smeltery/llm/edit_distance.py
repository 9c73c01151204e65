"""Bounded Levenshtein distance, computed in time linear in the string length."""


def bounded_edit_distance(left: str, right: str, max_edits: int) -> int:
    """Return the edit distance in code points, or `max_edits + 1` if it exceeds `max_edits`.

    Implements the banded algorithm of Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and
    Damerau Edit Distances" (2003). The bit vectors `vert_pos` and `vert_neg` mark the +1 and -1
    deltas in a distance matrix column, for the `2 * max_edits + 1` rows around the main diagonal.
    """
    shorter, longer = sorted(_strip_common_affixes(left, right), key=len)
    distance = len(longer) - len(shorter)
    if distance > max_edits:
        return max_edits + 1

    high_bit = 1 << 2 * max_edits
    band_mask = 2 * high_bit - 1
    target_bit = 1 << max_edits + distance
    vert_pos = band_mask >> max_edits << max_edits
    vert_neg = 0
    # Maps each character to the last row it occurred in and its match mask as of that row.
    char_masks: dict[str, tuple[int, int]] = {}
    for row in range(len(shorter) + max_edits):
        if row < len(longer):
            last_row, mask = char_masks.get(longer[row], (row, 0))
            char_masks[longer[row]] = row, mask >> row - last_row | high_bit
        if row < max_edits:
            continue
        last_row, mask = char_masks.get(shorter[row - max_edits], (row, 0))
        matches = mask >> row - last_row
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        distance += not diag_zero & target_bit
        if distance > max_edits:
            break
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return distance


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    for _ in range(2):
        prefix_length = _common_prefix_length(left, right)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return left, right


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        if left[low:middle] == right[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low
