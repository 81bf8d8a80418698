"""Words of a text as bytes: runs of ASCII letters, digits and all characters beyond ASCII."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# A to Z become small; every other ASCII character that is no letter or digit becomes a space.
_TABLE = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b > 0x7F or chr(b).isalnum() else 0x20
               for b in range(256))


def ascii_lower_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, with A to Z in lower case; none for null."""
    return text.translate(_TABLE).split() if text else []


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a batch where its rows reach ``limit`` in size; a larger row is a slice of its own."""
    ends, at = np.cumsum(sizes), 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield slice(at, upto)
        at = upto
