"""Statistics of whole texts that quality rules and classifiers look at."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tieout.llm import wordbytes as wb

_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_MARKS = np.isin(np.arange(256), [ord(c) for c in "!?"])

#: What a model sees of a document, in this order.
FEATURES = ("log_words", "mean_word_chars", "symbols_per_word", "repeated_line_share", "repeated_word_share",
            "upper_case_share", "digit_share", "marks_per_word", "distinct_word_share", "words_per_line")


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of items found twice or more within their text, and of those equal to an earlier one."""
    again, later = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    if len(hashes) > 1:
        keys = wb.mix(hashes + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        later[order[1:][same]] = True
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
    return again, later


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts per text. A null or empty text has zeros throughout."""
    words = wb.split(texts, wb.SPACED)
    n = len(texts)
    hashes, owner = words.hashes(), words.owner()
    count = lambda flags, of: np.bincount(of[flags], minlength=n)

    grams, at = wb.ngrams(hashes, words.bounds, 3)
    again, _ = _repeated(owner[at], grams)
    covered = np.zeros(len(hashes) + 2, bool)
    for k in range(3):
        covered[at[again] + k] = True

    lines = wb.split(texts, wb.LINES)
    has_word = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_owner = lines.owner()[has_word]
    _, line_repeats = _repeated(line_owner, lines.hashes()[has_word])

    _, word_repeats = _repeated(owner, hashes)
    data = words.data
    starts_character = (data & 0xC0) != 0x80
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": words.count_bytes(wb.SPACED[data] & starts_character),
        "n_symbols": words.count_bytes(_SYMBOLS[data]),
        "n_dup_lines": count(line_repeats, line_owner),
        "n_repeat_words": count(covered[:len(hashes)], owner),
        "n_lines": np.bincount(line_owner, minlength=n),
        "n_distinct_words": count(~word_repeats, owner),
        "n_upper": words.count_bytes(_UPPER[data]),
        "n_digits": words.count_bytes(_DIGIT[data]),
        "n_marks": words.count_bytes(_MARKS[data]),
    }


def features(stats: dict[str, np.ndarray]) -> np.ndarray:
    """One row of ``FEATURES`` per text; ratios of an empty text are 0."""
    words = np.maximum(stats["n_words"], 1)
    chars = np.maximum(stats["word_chars"], 1)
    lines = np.maximum(stats["n_lines"], 1)
    return np.stack([np.log1p(stats["n_words"]), stats["word_chars"] / words, stats["n_symbols"] / words,
                     stats["n_dup_lines"] / lines, stats["n_repeat_words"] / words, stats["n_upper"] / chars,
                     stats["n_digits"] / chars, stats["n_marks"] / words, stats["n_distinct_words"] / words,
                     np.log1p(stats["n_words"] / lines)], axis=1)
