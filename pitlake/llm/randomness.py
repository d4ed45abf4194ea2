"""Statistical randomness tests for short tokens, implemented as column expressions.

Each test returns a z-score that is approximately standard normal for symbols drawn uniformly from
the token's alphabet. The tests have little power on short tokens, so passing them is weak evidence.
The null hypothesis is therefore that the token is human-written, in which case the sum of squared
scores grows with its length. The p-value is the probability that a human-written token looks at
least as random as the observed one.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    btrim,
    cbrt,
    coalesce,
    exp,
    greatest,
    lit,
    log,
    octet_length,
    position,
    regexp_count,
    regexp_extract_all,
    replace,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from pitlake.llm.expressions import let

# Alphabets of common key encodings, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}
# Pool symbols into classes so that even a short token has enough per bin to reveal a bias.
_SYMBOL_CLASSES = ("[^A-Za-z]", "[AEIOUaeiou]", "[A-Z&&[^AEIOU]]", "[a-z&&[^aeiou]]")
# Assumed contribution of each symbol in a name, path or phrase to the sum of squared scores.
_STRUCTURE_PER_SYMBOL = 0.5


def infer_encoding(token: Column) -> Column:
    """Return the ``name`` and ``alphabet`` of the smallest encoding matching the token, or null."""
    return coalesce(
        *(
            when(
                btrim(token, lit(alphabet)) == "",
                struct(lit(name).alias("name"), lit(alphabet).alias("alphabet")),
            )
            for name, alphabet in ALPHABETS.items()
        )
    )


def run_randomness_tests(token: Column, alphabet: Column) -> Column:
    """Return four z-scores: symbol uniformity, class uniformity, runs and serial correlation."""
    num_symbols = F.length(alphabet)
    values = transform(
        _split_chars(token), lambda c: position(c, alphabet) - (num_symbols + 1) / 2
    )
    return let(
        values,
        lambda centred: array(
            _symbol_uniformity(token, alphabet),
            _class_uniformity(token, alphabet),
            _runs_test_score(centred),
            _serial_correlation(centred, variance=(num_symbols * num_symbols - 1) / 12),
        ),
    )


def human_text_p_value(token: Column, alphabet: Column) -> Column:
    """Return a p-value that is small if the token is too random for its length to be human text."""
    noncentrality = F.length(token) * _STRUCTURE_PER_SYMBOL

    def lower_tail_probability(scores: Column) -> Column:
        dof = size(scores)
        sum_squares = _array_sum(transform(scores, lambda score: score * score))
        score = _chi_squared_to_z_score(
            sum_squares, dof + noncentrality, 2 * dof + 4 * noncentrality
        )
        return let(score, _normal_cdf)

    return let(run_randomness_tests(token, alphabet), lower_tail_probability)


def filter_by_fdr(candidates: Column, rate: float) -> Column:
    """Keep the structs whose ``p_value`` is significant at the given false discovery rate.

    Uses the weighted Benjamini-Hochberg procedure (Genovese, Roeder and Wasserman, 2006).
    Longer spans get higher weights because the tests have more power on them.
    """

    def weight(span: Column) -> Column:
        return log(span["end"] - span["start"])

    def apply_step_up(spans: Column, total_weight: Column) -> Column:
        def required_rank(span: Column) -> Column:
            """Return the number of discoveries required for this span to be significant."""
            return span["p_value"] * total_weight / (weight(span) * rate)

        required_ranks = sort_array(transform(spans, required_rank))
        threshold = array_max(F.filter(required_ranks, lambda rank, i: rank <= i + 1))
        return let(
            threshold,
            lambda cutoff: F.filter(spans, lambda span: required_rank(span) <= cutoff),
        )

    return let(
        candidates,
        lambda spans: let(
            _array_sum(transform(spans, weight)),
            lambda total: apply_step_up(spans, total),
        ),
    )


def _symbol_uniformity(token: Column, alphabet: Column) -> Column:
    length = octet_length(token)
    num_symbols = F.length(alphabet)

    def symbol_term(symbol: Column) -> Column:
        return _chi_squared_term(
            length - octet_length(replace(token, symbol)), length / num_symbols
        )

    statistic = _array_sum(transform(_split_chars(alphabet), symbol_term))
    return _one_sided_score(
        _chi_squared_to_z_score(statistic, num_symbols - 1, 2 * (num_symbols - 1))
    )


def _class_uniformity(token: Column, alphabet: Column) -> Column:
    class_probs = [
        regexp_count(alphabet, lit(c)) / F.length(alphabet) for c in _SYMBOL_CLASSES
    ]
    terms = [
        _chi_squared_term(
            regexp_count(token, lit(symbol_class)), prob * F.length(token)
        )
        for symbol_class, prob in zip(_SYMBOL_CLASSES, class_probs)
    ]
    num_classes = reduce(add, map(signum, class_probs))
    return _one_sided_score(
        let(
            num_classes - 1,
            lambda dof: _chi_squared_to_z_score(reduce(add, terms), dof, 2 * dof),
        )
    )


def _runs_test_score(centred: Column) -> Column:
    """Return the z-score for runs in the lower and upper halves of the alphabet.

    In a random token, each adjacent pair of symbols ends a run with probability 0.5.
    """
    num_pairs = size(centred) - 1
    sign_changes = size(
        F.filter(_neighbour_products(centred), lambda product: product < 0)
    )
    return (2 * sign_changes - num_pairs) / sqrt(num_pairs)


def _serial_correlation(centred: Column, variance: Column) -> Column:
    return _array_sum(_neighbour_products(centred)) / (
        variance * sqrt(size(centred) - 1)
    )


def _neighbour_products(values: Column) -> Column:
    num_pairs = size(values) - 1
    return zip_with(
        F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs), lambda a, b: a * b
    )


def _chi_squared_term(observed: Column, expected: Column) -> Column:
    return zeroifnull(try_divide(F.pow(observed - expected, 2), expected))


def _one_sided_score(score: Column) -> Column:
    """Clamp negative scores to zero, since unusually uniform counts do not indicate human text."""
    return greatest(score, lit(0.0))


def _chi_squared_to_z_score(
    statistic: Column, mean: Column, variance: Column
) -> Column:
    """Convert a central or noncentral chi-squared value to a z-score (Wilson and Hilferty, 1931)."""
    scaled_variance = variance / (9.0 * mean * mean)
    return (cbrt(statistic / mean) - 1 + scaled_variance) / sqrt(scaled_variance)


def _normal_cdf(score: Column) -> Column:
    """Approximate the standard normal CDF with the logistic formula of Page (1977)."""
    return 1 / (1 + exp(-1.5976 * score - 0.070566 * F.pow(score, 3)))


def _split_chars(text: Column) -> Column:
    return regexp_extract_all(text, lit("."), 0)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
