"""Statistical randomness tests for strings, implemented as column expressions.

The null hypothesis is that a string was drawn uniformly from its encoding's alphabet, like a
generated key. Each test returns a p-value, which is small for structured strings such as words
and names.
"""

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_sort,
    cbrt,
    coalesce,
    exp,
    get,
    greatest,
    lit,
    octet_length,
    position,
    regexp_replace,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from wattledger.llm.expressions import let, total

_BASE62 = digits + ascii_uppercase + ascii_lowercase

# (name, detection regex, alphabet), from narrowest to widest. Single-case strings must contain a
# digit, or every long word would be misclassified as one of the single-case encodings.
ENCODINGS = (
    ("decimal", "[0-9]++", digits),
    ("hex", "[0-9a-f]++", digits + "abcdef"),
    ("hex", "[0-9A-F]++", digits + "ABCDEF"),
    ("base32", "[A-Z]*+[A-Z2-7]++", "234567" + ascii_uppercase),
    ("base32", "[a-z]*+[a-z2-7]++", "234567" + ascii_lowercase),
    ("base36", "[A-Z]*+[A-Z0-9]++", digits + ascii_uppercase),
    ("base36", "[a-z]*+[a-z0-9]++", digits + ascii_lowercase),
    ("base62", "[A-Za-z0-9]++", _BASE62),
    ("base64", "[A-Za-z0-9+/]++", "+/" + _BASE62),
    ("base64url", "[A-Za-z0-9_-]++", "-_" + _BASE62),
)
_CHARACTER_CLASSES = ("0-9", "A-Z", "a-z", "+/_-")

# Coefficients for the normal tail approximation (Abramowitz and Stegun, formula 26.2.17).
_TAIL_SCALE = 0.2316419
_TAIL_TERMS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def infer_encoding(token: Column) -> Column:
    """Return the `name` and `alphabet` of the narrowest matching encoding, or null if none."""
    return coalesce(
        *(
            when(
                token.rlike(rf"\A{pattern}\z"),
                struct(lit(name).alias("name"), lit(alphabet).alias("alphabet")),
            )
            for name, pattern, alphabet in ENCODINGS
        )
    )


def battery(token: Column, alphabet: Column) -> Column:
    """Return four p-values: symbol and character-class chi-squared, runs and serial correlation."""
    centre = (F.length(alphabet) + 1) / 2
    centred = transform(
        split(token, ""), lambda symbol: position(symbol, alphabet) - centre
    )
    return let(
        centred,
        lambda values: array(
            _symbol_uniformity_p_value(token, alphabet),
            _class_uniformity_p_value(token, alphabet),
            _runs_test_p_value(values),
            _serial_correlation_p_value(values),
        ),
    )


def combine_p_values(p_values: Column) -> Column:
    """Combine an array of p-values using the Simes (1986) method."""
    return let(
        array_sort(p_values),
        lambda ranked: array_min(
            transform(ranked, lambda p, i: p * size(ranked) / (i + 1))
        ),
    )


def benjamini_hochberg_threshold(p_values: Column, fdr: float) -> Column:
    """Return the largest p-value rejected by the Benjamini-Hochberg procedure, or -1 if none."""
    rejected = let(
        array_sort(p_values),
        lambda ranked: F.filter(ranked, lambda p, i: p <= fdr * (i + 1) / size(ranked)),
    )
    return coalesce(array_max(rejected), lit(-1.0))


def _symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    length = octet_length(token)
    num_symbols = F.length(alphabet)
    squared_counts = transform(
        split(alphabet, ""),
        lambda symbol: F.pow(length - octet_length(replace(token, symbol)), 2),
    )
    return _chi_squared_tail(
        total(squared_counts) * num_symbols / length - length, num_symbols - 1
    )


def _class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared p-value over character classes.

    Pooling symbols into classes preserves the test's power for strings shorter than their alphabet.
    """

    def class_fraction(text: Column, exclude_pattern: Column) -> Column:
        return F.length(regexp_replace(text, exclude_pattern, lit(""))) / F.length(text)

    terms = [
        try_divide(
            F.pow(class_fraction(token, pattern), 2), class_fraction(alphabet, pattern)
        )
        for pattern in (lit(f"[^{char_class}]+") for char_class in _CHARACTER_CLASSES)
    ]
    return let(
        array_compact(array(*terms)),
        lambda valid_terms: when(
            size(valid_terms) > 1,
            _chi_squared_tail(
                F.length(token) * (total(valid_terms) - 1), size(valid_terms) - 1
            ),
        ).otherwise(1.0),
    )


def _runs_test_p_value(values: Column) -> Column:
    """Return the p-value for runs above and below the alphabet's midpoint.

    Under the null hypothesis, each symbol starts a new run with probability 1/2.
    """
    num_pairs = greatest(size(values) - 1, lit(1))
    sign_changes = size(
        F.filter(values, lambda value, i: value * get(values, i - 1) < 0)
    )
    return 2 * _normal_tail(F.abs(2 * sign_changes - num_pairs) / sqrt(num_pairs))


def _serial_correlation_p_value(values: Column) -> Column:
    """Return the p-value for circular lag-1 serial correlation (Knuth, TAOCP 3.3.2 K)."""
    n = size(values)
    sum_xy = total(transform(values, lambda value, i: value * get(values, (i + 1) % n)))
    sum_xx = total(transform(values, lambda value: value * value))
    correlation = let(
        F.pow(total(values), 2),
        lambda bias: try_divide(n * sum_xy - bias, n * sum_xx - bias),
    )
    return coalesce(2 * _normal_tail(F.abs(correlation + 1 / n) * sqrt(n)), lit(0.0))


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the upper tail with the Wilson-Hilferty (1931) cube-root transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _normal_tail(z_score: Column) -> Column:
    def survival_function(z: Column) -> Column:
        polynomial = let(
            1 / (1 + _TAIL_SCALE * F.abs(z)),
            lambda t: reduce(
                lambda acc, coeff: (acc + coeff) * t, reversed(_TAIL_TERMS), 0.0
            ),
        )
        tail_probability = polynomial * exp(-z * z / 2) / math.sqrt(2 * math.pi)
        return F.abs((z < 0).cast("double") - tail_probability)

    return let(z_score, survival_function)
