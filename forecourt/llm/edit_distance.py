"""Bounded Levenshtein distance check using the banded bit-parallel algorithm (Hyyrö, 2003)."""

from os.path import commonprefix


def within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Return whether at most `max_edits` code point insertions, deletions and substitutions turn `a` into `b`.

    Only the 2 * max_edits + 1 central diagonals of the distance matrix affect the result. A column of that band
    is stored as two bit vectors, marking the positive and negative deltas between each cell and the one above it.
    """
    length_diff = len(a) - len(b)
    if abs(length_diff) > max_edits:
        return False
    for _ in ("prefix", "suffix"):
        common_length = len(commonprefix([a, b]))
        a = a[common_length:][::-1]
        b = b[common_length:][::-1]

    band_mask = (1 << 2 * max_edits + 1) - 1
    high_bit = 1 << 2 * max_edits
    vert_neg = (1 << max_edits) - 1
    vert_pos = band_mask ^ vert_neg
    distance = abs(length_diff)
    # Maps each character of `a` to the last row it appeared in and its match mask when that row entered the band.
    char_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(char: str, row: int) -> int:
        last_row, mask = char_masks.get(char, (0, 0))
        return mask >> row - last_row

    for row in range(len(b) + max_edits):
        if row < len(a):
            char_masks[a[row]] = row, get_match_mask(a[row], row) | high_bit
        if row < max_edits:
            continue
        matches = get_match_mask(b[row - max_edits], row)
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        distance += ~diag_zero >> max_edits + length_diff & 1
        if distance > max_edits:
            return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return True
