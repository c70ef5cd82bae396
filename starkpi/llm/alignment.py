"""Banded edit distance using Myers' bit-parallel algorithm (JACM 1999)."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

_MIN_STRIP = 256


def banded_edit_distance(
    left: Sequence[Hashable], right: Sequence[Hashable], max_distance: int
) -> int | None:
    """Return the Levenshtein distance between two sequences, or None if it exceeds `max_distance`.

    The band starts narrow and widens only if no alignment is found, so even long near duplicates are cheap to compare.
    """
    if len(left) > len(right):
        left, right = right, left
    length_diff = len(right) - len(left)
    if length_diff > max_distance:
        return None
    limit = min(max_distance, length_diff + _MIN_STRIP)
    while (
        distance := _edit_distance_in_band(left, right, (limit - length_diff) // 2)
    ) > limit:
        if limit == max_distance:
            return None
        limit = min(max_distance, distance, 4 * limit)
    return distance


def _edit_distance_in_band(
    columns: Sequence[Hashable], rows: Sequence[Hashable], band_margin: int
) -> int:
    """Return an upper bound on the edit distance that is exact if an optimal alignment lies within the band.

    The band extends `band_margin` beyond the diagonals through the start and end corners of the DP matrix. Each
    column is encoded as two bit vectors, `vp` and `vn`, marking the rows with a vertical delta of +1 and -1.
    Columns are processed in strips, and each strip tracks only the rows that intersect the band.
    """
    lower_bandwidth = len(rows) - len(columns) + band_margin
    strip_width = max(_MIN_STRIP, band_margin + lower_bandwidth)
    top = bottom = top_score = vp = vn = 0
    for strip_start in range(0, len(columns), strip_width):
        n_dropped = max(0, strip_start - band_margin) - top
        dropped_mask = (1 << n_dropped) - 1
        top_score += (vp & dropped_mask).bit_count() - (vn & dropped_mask).bit_count()
        top += n_dropped
        n_retained = bottom - top
        bottom = min(len(rows), strip_start + strip_width + lower_bandwidth)
        row_mask = (1 << (bottom - top)) - 1
        vp = vp >> n_dropped | row_mask >> n_retained << n_retained
        vn = vn >> n_dropped

        match_masks: dict[Hashable, int] = {}
        for row, symbol in enumerate(rows[top:bottom]):
            match_masks[symbol] = match_masks.get(symbol, 0) | 1 << row
        for symbol in columns[strip_start : strip_start + strip_width]:
            eq = match_masks.get(symbol, 0)
            d0 = (((eq & vp) + vp) ^ vp) | eq | vn
            hp = (vn | (d0 | vp) ^ row_mask) << 1 | 1
            hn = (vp & d0) << 1
            vp = (hn | ~(d0 | hp)) & row_mask
            vn = hp & d0 & row_mask
            top_score += 1
    return top_score + vp.bit_count() - vn.bit_count() + len(rows) - bottom
