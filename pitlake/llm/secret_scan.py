"""Detect credentials in text using known patterns and randomness tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from pitlake.llm.expressions import let, prefix_sums, text_or_empty
from pitlake.llm.randomness import filter_by_fdr, infer_encoding, human_text_p_value

RANDOM_KIND = "random"
PATTERN_KINDS = ("assign", "access", "hex")
FALSE_DISCOVERY_RATE = 0.05

# Patterns for an assignment to a credential keyword, an access key id, and a long hex digest.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"
# Skip tokens too short to test reliably, and plain words or numbers, which are not encoded keys.
_TOKEN_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
_WORD_OR_NUMBER_PATTERN = "^(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)$"


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add ``secrets``: structs of ``kind``, ``start`` and ``end``, ordered by start, then kind.

    Offsets are in code points and ``end`` is exclusive. Spans of different kinds may overlap.
    Spans of kind ``random`` passed the randomness tests and also have an ``encoding`` and a
    ``p_value``. The false discovery rate is controlled per document.

    Each result depends only on the row's full text, so no shuffle is needed and duplicate rows get
    the same result. A null or empty text has no secrets. Empty input gives an empty result.
    """
    if not 0 < false_discovery_rate < 1:
        raise ValueError("the false-discovery rate must lie between 0 and 1")
    text = text_or_empty()
    spans = concat(
        _matches_to_spans(
            "assign",
            F.filter(_find_matches(text, _ASSIGNMENT_PATTERN), _has_long_value),
        ),
        _matches_to_spans("access", _find_matches(text, _ACCESS_KEY_PATTERN)),
        _matches_to_spans("hex", _find_matches(text, _HEX_PATTERN)),
        filter_by_fdr(_score_tokens(text), false_discovery_rate),
    )
    # The sort is stable. The explode stops Catalyst from inlining the scan into downstream filters.
    sorted_spans = array_sort(spans, lambda left, right: left["start"] - right["start"])
    return docs.withColumn("secrets", explode(array(sorted_spans)))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches with their offsets.

    Offsets are computed from prefix sums of the match and gap lengths.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_sums(zip_with(gaps, matches, lambda a, b: length(a) + length(b)))
        with_offsets = zip_with(
            matches,
            ends,
            lambda value, end: struct(
                value.alias("value"),
                (end - length(value)).alias("start"),
                end.alias("end"),
            ),
        )
        return when(size(matches) > 0, with_offsets).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _has_long_value(match: Column) -> Column:
    return (
        length(regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))
        >= _MIN_VALUE_LENGTH
    )


def _score_tokens(text: Column) -> Column:
    def score_match(match: Column) -> Column:
        token = match["value"]

        def build_scored_span(encoding: Column) -> Column:
            p_value = human_text_p_value(token, encoding["alphabet"])
            return when(
                encoding.isNotNull(),
                _build_span(RANDOM_KIND, match, encoding["name"], p_value),
            )

        return when(
            ~token.rlike(_WORD_OR_NUMBER_PATTERN),
            let(infer_encoding(token), build_scored_span),
        )

    return array_compact(transform(_find_matches(text, _TOKEN_PATTERN), score_match))


def _matches_to_spans(kind: str, matches: Column) -> Column:
    null_fields = lit(None).cast("string"), lit(None).cast("double")
    return transform(matches, lambda match: _build_span(kind, match, *null_fields))


def _build_span(kind: str, match: Column, encoding: Column, p_value: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        encoding.alias("encoding"),
        p_value.alias("p_value"),
    )
