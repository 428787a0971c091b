"""Fill-in-the-middle examples: documents cut in three, with the middle moved to the end.

Cuts are drawn in characters, while texts are stored as UTF-8 bytes. A learned
rank index leads from one to the other: line segments fitted to the byte offsets
of all character boundaries predict the offset of a cut to within a few bytes,
and the residual stored for that boundary makes it exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.common import short_batches, text_or_empty

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"

SEED = 1
PLAIN_PERCENT = 10
SPM_PERCENT = 20

# Bytes by which a segment may miss a boundary; residuals are stored in one byte.
MAX_ERROR = 64
# Boundaries to which a segment is fitted at first; the number doubles while they fit.
_FIRST_WINDOW = 4096


def fit_segments(offsets: np.ndarray, max_error: int = MAX_ERROR) -> np.ndarray:
    """Rows ``(first rank, offset there, slope)`` of segments that pass all ``offsets``
    within ``max_error``.

    A segment starts on a boundary and goes on for as long as one slope serves every
    boundary since then, which is when the largest lower limit of the slope is not
    above the smallest upper one.
    """
    segments, first = [], 0
    while first < len(offsets):
        window, slope = _FIRST_WINDOW, 0.0
        while True:
            rise = offsets[first + 1 : first + window] - offsets[first]
            steps = np.arange(1, len(rise) + 1)
            low = np.maximum.accumulate((rise - max_error) / steps)
            high = np.minimum.accumulate((rise + max_error) / steps)
            fits = int(np.searchsorted(low > high, True))
            if fits < len(rise) or first + window >= len(offsets):
                break
            window *= 2
        if fits:
            slope = (low[fits - 1] + high[fits - 1]) / 2
        segments.append((first, offsets[first], slope))
        first += fits + 1
    return np.array(segments, np.float64)


class BoundaryIndex:
    """Byte offsets of the character boundaries of a UTF-8 text, by rank."""

    def __init__(self, text: bytes, max_error: int = MAX_ERROR):
        starts = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
        offsets = np.append(starts, len(text))
        self.n_chars = len(starts)
        self._segments = fit_segments(offsets, max_error)
        ranks = np.arange(len(offsets))
        self._residuals = (offsets - self._predicted(ranks)).astype(np.int8)

    def _predicted(self, ranks: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self._segments[:, 0], ranks, side="right") - 1
        first, offset, slope = self._segments[place].T
        return np.rint(offset + slope * (ranks - first)).astype(np.int64)

    def offsets(self, ranks: list[int]) -> list[int]:
        """The exact byte offsets at which characters number ``ranks`` begin."""
        ranks = np.asarray(ranks)
        return (self._predicted(ranks) + self._residuals[ranks]).tolist()


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts each text at its two drawn ranks and puts the parts in the order of its form."""
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        forms, ones, others = (batch.column(c).to_pylist() for c in ("form", "one", "other"))
        sizes, prefixes, middles, outputs = [], [], [], []
        for text, form, one, other in zip(texts, forms, ones, others):
            index = BoundaryIndex(text)
            sizes.append(index.n_chars)
            if form == PLAIN:
                prefixes.append(None)
                middles.append(None)
                outputs.append(text)
                continue
            first, last = sorted((one % (index.n_chars + 1), other % (index.n_chars + 1)))
            a, b = index.offsets([first, last])
            if form == PSM:
                parts = (p, text[:a], s, text[b:], m, text[a:b])
            else:
                parts = (s, text[b:], p, text[:a], m, text[a:b])
            prefixes.append(first)
            middles.append(last - first)
            outputs.append(b"".join(parts))
        columns = [
            batch.column("doc_id"),
            pa.array(sizes, pa.int64()),
            batch.column("form"),
            pa.array(prefixes, pa.int64()),
            pa.array(middles, pa.int64()),
            pa.array(outputs, pa.binary()).cast(pa.string()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names)


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = SEED,
    plain_percent: int = PLAIN_PERCENT,
    spm_percent: int = SPM_PERCENT,
) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)``, one row per input row.

    ``n`` counts the characters of a text. Its two cuts and its form come from a hash
    of ``seed`` and the id, so reruns agree and rows that repeat an id draw alike; a
    null id draws like an empty one. Forms: ``psm`` puts prefix, suffix and middle
    behind their markers, ``spm`` the suffix first, and ``plain`` leaves the text as
    it is. ``plain_percent`` of all texts stay plain, as do null and empty ones
    (both have an empty output) and those that hold a marker; of the others,
    ``spm_percent`` become ``spm``. Other columns are not read; an empty table gives
    an empty result.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    digest = F.sha2(key, 256)

    def draw(number: int) -> Column:
        return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")

    drawn = docs.select(
        F.col(id_col).alias("doc_id"),
        text_or_empty(F.col(text_col)).alias("text"),
        draw(0).alias("one"),
        draw(1).alias("other"),
        draw(2).alias("share"),
        draw(3).alias("order"),
    )
    text = F.col("text")
    plain = (text == "") | (F.col("share") % 100 >= 100 - plain_percent)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain |= text.contains(marker)
    form = F.when(plain, PLAIN).when(F.col("order") % 100 < spm_percent, SPM).otherwise(PSM)
    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        short_batches(drawn)
        .select("doc_id", "text", form.alias("form"), "one", "other")
        .mapInArrow(
            _rearranged,
            f"doc_id {id_type}, n bigint, form string, prefix_chars bigint, "
            "middle_chars bigint, output string",
        )
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``.

    A text with a marker of its own stays plain, so the markers found in any other
    output are exactly the three that were put in.
    """
    parts = F.split(output, "<[PSM]>", -1)
    return (
        F.when(form == PSM, F.concat(parts[1], parts[3], parts[2]))
        .when(form == SPM, F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
