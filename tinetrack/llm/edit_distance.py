"""Exact edit distance between a pattern and the best-matching substring of a text."""


def substring_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``.

    Uses Myers' bit-parallel algorithm (1999), which stores each column of the dynamic programming
    matrix as bit vectors of positive and negative vertical deltas (``vp``, ``vn``). ``hp`` and
    ``hn`` are the horizontal deltas, and ``d0`` marks zero diagonal deltas.
    """
    if pattern in text:
        return 0
    pattern_masks = [0] * 256
    for i, byte in enumerate(pattern):
        pattern_masks[byte] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)

    vp, vn = full_mask, 0
    best_distance = distance = len(pattern)
    for byte in text:
        eq = pattern_masks[byte]
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        if hp & high_bit:
            distance += 1
        elif hn & high_bit:
            distance -= 1
            best_distance = min(best_distance, distance)
        hp <<= 1
        vp = ((hn << 1) | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
    return best_distance
