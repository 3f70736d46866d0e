"""Bounded edit distance for approximate string matching."""

from os.path import commonprefix


def bounded_edit_distance(left: str, right: str, limit: int) -> int:
    """Return the Levenshtein distance in code points, or `limit + 1` if it exceeds `limit`.

    Only diagonals within `limit` of the main diagonal affect the result. Each column of that band
    is stored as bit vectors of deltas and computed in a few bitwise operations, as in Hyyrö, "A
    Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances" (2003).
    """
    shorter, longer = sorted(_strip_common_affixes(left, right), key=len)
    distance = len(longer) - len(shorter)
    if distance > limit:
        return limit + 1

    band_width = 2 * limit + 1
    band_mask = (1 << band_width) - 1
    final_diagonal = 1 << (limit + distance)
    vertical_neg = (1 << limit) - 1
    vertical_pos = band_mask ^ vertical_neg
    row_chars = [None] * limit + list(longer)
    for column, char in enumerate(shorter):
        band_chars = row_chars[column : column + band_width]
        match_mask = sum(
            1 << bit for bit, row_char in enumerate(band_chars) if row_char == char
        )
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        ) & band_mask
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_neg = (diagonal_zero >> 1) & horizontal_pos
        vertical_pos = (
            horizontal_neg | ~((diagonal_zero >> 1) | horizontal_pos)
        ) & band_mask
        distance += not diagonal_zero & final_diagonal
        if distance > limit:
            break
    return distance


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    for _ in range(2):
        prefix_length = len(commonprefix([left, right]))
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return left, right
