"""Quality rules on repetition inside a text, from its suffix array.

The suffix array of a text's words puts equal passages side by side, and
the longest common prefix of neighbours says how far they agree. Every
maximal repeated passage is such a prefix, so the union of these prefixes
is exactly the repeated part of the text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airprox.llm.suffixes import suffix_array
from airprox.llm.texts import annotate, unused
from airprox.llm.words import CHARACTER_START, WHITE_SPACE, byte_table, hash_spans, spans

SYMBOLS = byte_table(b"#*$%&|<>")
_WORD_CHARACTER = CHARACTER_START & ~WHITE_SPACE

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, longest_repeat long"
)


def repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest passage that starts there
    and occurs elsewhere too (occurrences may overlap)."""
    order, common = suffix_array(symbols)
    found = np.zeros(len(symbols), dtype=np.int64)
    found[order[:-1]] = common
    found[order[1:]] = np.maximum(found[order[1:]], common)
    return found


def covered(lengths: np.ndarray, least: int) -> int:
    """Positions inside repeated passages of at least ``least`` symbols."""
    starts = np.flatnonzero(lengths >= least)
    if not len(starts):
        return 0
    ends = np.maximum.accumulate(starts + lengths[starts])
    before = np.append(0, ends[:-1])
    return int((ends - np.maximum(starts, before)).sum())


def _measure(least: int):
    def one(text: np.ndarray | None) -> tuple:
        if text is None or not len(text):
            return (0,) * 6
        starts, ends = spans(text)
        lengths = repeat_lengths(hash_spans(text, starts, ends))
        lines = [x for x in text.tobytes().split(b"\n") if x.strip(b" \t\x0b\x0c\r")]
        return (
            len(starts),
            int(np.count_nonzero(_WORD_CHARACTER[text])),
            int(np.count_nonzero(SYMBOLS[text])),
            len(lines) - len(set(lines)),
            covered(lengths, least),
            int(lengths.max(initial=0)),
        )

    return one


def measure_repetition(
    docs: DataFrame, text: str = "text", keep: list[str] | None = None, into: str = "repetition", window: int = 8
) -> DataFrame:
    """Word, symbol and repetition counts of every text, in a struct ``into``.

    Words are runs without ASCII white space. ``n_repeat_words`` counts the
    words inside passages of ``window`` or more words that occur at least
    twice in the text, first occurrence included; ``longest_repeat`` is the
    longest such passage in words, whatever its length. ``n_dup_lines``
    counts lines with a word that equal an earlier line.

    One row per input row with the ``keep`` columns (all by default). A null
    or empty text has zeros everywhere; repeated rows are measured each.
    """

    def make():
        one = _measure(window)
        return lambda texts: [one(t) for t in texts]

    return annotate(docs, text, docs.columns if keep is None else keep, into, FIELDS, make)


def too_short_or_repetitive(m: str, min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Fewer than ``min_words`` words, or too large a repeated share."""
    n, repeated = F.col(f"{m}.n_words"), F.col(f"{m}.n_repeat_words")
    return (n < min_words) | (100 * repeated > max_repeat_percent * n)


def repeats_at_length(m: str, max_repeat: int = 200, max_repeat_percent: int = 20) -> Column:
    """A passage of more than ``max_repeat`` words occurs twice, or repeated
    passages make up more than ``max_repeat_percent`` of the text."""
    n, repeated = F.col(f"{m}.n_words"), F.col(f"{m}.n_repeat_words")
    return (F.col(f"{m}.longest_repeat") > max_repeat) | (100 * repeated > max_repeat_percent * n)


def keep_unrepetitive(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes the length and repetition limits, unchanged."""
    m = unused(docs, "repetition")
    measured = measure_repetition(docs, text, into=m)
    return measured.where(~too_short_or_repetitive(m) & ~repeats_at_length(m)).drop(m)
