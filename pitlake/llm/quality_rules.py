"""Remove low-quality lines from documents, then reject documents with too little content left."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitlake.llm.batches import as_utf8, with_computed_columns

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_SENTENCE_PUNCTUATION = re.compile(r"""[.!?…:;,]["'”’»)\]]*(?:\s|$)|[。！？，、؟।]""")
_NOISE_CHARS = b"#*$%&^~{}!?"
_MENU_SEPARATORS = frozenset(
    separator.encode() for separator in "| > >> » › • · / ::".split()
)
# Link and button labels that fill a whole line, and phrases from legal and technical notices.
_MENU_LABELS = frozenset(
    "about us,back to top,contact,contact us,home,log in,login,menu,next,next page,previous,"
    "previous page,read more,search,share,sign in,sign up,skip to content".split(",")
)
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "copyright (c)",
    "copyright ©",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "todos os direitos reservados",
    "tous droits réservés",
    "use cookies",
    "uses cookies",
)


class QualityThresholds(NamedTuple):
    """Thresholds for the line-level rules, followed by those for the document-level rules."""

    max_noise_per_word: float = 0.5
    max_separator_share: float = 0.2
    max_notice_words: int = 40
    max_lost_share: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50


class QualityResult(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    kept: bool
    n_punctuation_lines: int
    n_navigation_lines: int
    n_boilerplate_lines: int
    lost_share: float
    clean_text: str


_QUALITY_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, n_punctuation_lines long, n_navigation_lines long,
    n_boilerplate_lines long, lost_share double, clean_text string
"""


def clean_lines(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add the ``QualityResult`` fields, including the cleaned text and whether to keep it.

    The first five describe the original text, counting words, code points in words, symbols,
    duplicate lines, and words in trigrams that occur more than once. ``base_failed`` flags a text
    that is too short or repetitive. Any other text is ``kept``, unless the removed lines contain
    too large a fraction of its word characters (``lost_share``).

    Each result depends only on the row's full text, so duplicate rows get the same result.
    A null text is treated as empty and rejected. A value exactly at a threshold passes. Empty input
    gives an empty result.
    """

    def evaluate_batch(texts: pa.Array) -> Iterable[tuple]:
        return zip(*(evaluate_quality(text, thresholds) for text in as_utf8(texts)))

    return with_computed_columns(docs, evaluate_batch, _QUALITY_RESULT_SCHEMA)


def evaluate_quality(
    text: bytes, thresholds: QualityThresholds = QualityThresholds()
) -> QualityResult:
    words = []
    line_counts = Counter()
    valid_lines = []
    lines_by_rule = Counter()
    chars_by_rule = Counter()
    for line in text.split(b"\n"):
        rule = None
        if line_words := line.split():
            rule = broken_rule(line, line_words, thresholds)
            words += line_words
            line_counts[line] += 1
            lines_by_rule[rule] += 1
            chars_by_rule[rule] += len(b"".join(line_words).decode())
        if rule is None:
            valid_lines.append(line)

    word_chars = chars_by_rule.total()
    num_repeated = _count_repeated_words(words)
    lost_share = (word_chars - chars_by_rule[None]) / max(word_chars, 1)
    base_failed = len(
        words
    ) < thresholds.min_words or 100 * num_repeated > thresholds.max_repeat_percent * len(
        words
    )
    return QualityResult(
        n_words=len(words),
        word_chars=word_chars,
        n_symbols=_count_chars(text, _SYMBOLS),
        n_dup_lines=line_counts.total() - len(line_counts),
        n_repeat_words=num_repeated,
        base_failed=base_failed,
        kept=not base_failed and lost_share <= thresholds.max_lost_share,
        n_punctuation_lines=lines_by_rule["punctuation"],
        n_navigation_lines=lines_by_rule["navigation"],
        n_boilerplate_lines=lines_by_rule["boilerplate"],
        lost_share=lost_share,
        clean_text=b"\n".join(valid_lines).decode(),
    )


def broken_rule(
    line: bytes, words: list[bytes], thresholds: QualityThresholds = QualityThresholds()
) -> str | None:
    """Return the first rule that the line violates, or None if it passes them all.

    - ``navigation``: a standalone menu label, or a list of items joined by separators.
    - ``boilerplate``: a short line containing a boilerplate phrase.
    - ``punctuation``: no sentence punctuation, or too many punctuation marks and symbols.
    """
    lowered = line.decode().lower()
    num_separators = sum(map(_MENU_SEPARATORS.__contains__, words))
    if (
        num_separators > thresholds.max_separator_share * len(words)
        or lowered.strip() in _MENU_LABELS
    ):
        return "navigation"
    if len(words) <= thresholds.max_notice_words and any(
        phrase in lowered for phrase in _BOILERPLATE_PHRASES
    ):
        return "boilerplate"
    # Ignore one noise character so that short questions and exclamations can pass.
    is_noisy = _count_chars(
        line, _NOISE_CHARS
    ) - 1 > thresholds.max_noise_per_word * len(words)
    if is_noisy or not _SENTENCE_PUNCTUATION.search(lowered):
        return "punctuation"
    return None


def _count_chars(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(_REPEAT_WINDOW))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = (
        np.fromiter(map(counts.__getitem__, ngrams), np.int64, len(ngrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(_REPEAT_WINDOW))))
