"""Search terms of whole texts: runs of digits, letters and non-ASCII characters.

Only A-Z are lower-cased. UTF-8 writes non-ASCII characters in bytes above 0x7F, so
runs of bytes are runs of characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from tidewater.llm.words import TextWords, words_of

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_KEPT = UPPER + UPPER.lower() + "0123456789"
BREAKS = "".join(chr(c) for c in range(128) if chr(c) not in _KEPT)
_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[[ord(c) for c in BREAKS]] = True


def terms_of(texts: pa.Array) -> TextWords:
    """The terms of every text, for use inside Arrow tasks; hash them with ``lower=True``."""
    return words_of(texts, _IS_BREAK)


def term_array(text: Column) -> Column:
    """The terms of a text in order, as a column of DataFrame functions; null has none."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER + BREAKS, UPPER.lower() + " " * len(BREAKS))
    return F.array_remove(F.split(plain, " "), "")
