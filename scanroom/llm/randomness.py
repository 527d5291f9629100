"""Statistical randomness tests for encoded strings, implemented as Spark expressions."""

from __future__ import annotations

import math
import re
from string import ascii_lowercase as LOWER
from string import ascii_uppercase as UPPER
from string import digits as DIGITS
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanroom.llm.expressions import let


class Encoding(NamedTuple):
    """An encoding's alphabet, ordered by symbol value, and the minimum testable string length."""

    name: str
    alphabet: str
    min_length: int

    def fits(self, value: Column) -> Column:
        """Check whether `value` uses only this alphabet and meets the minimum length.

        Single-case alphabets also match ordinary words and numbers, so they require at least one
        letter and one digit.
        """
        is_single_case = self.alphabet in (self.alphabet.lower(), self.alphabet.upper())
        lookaheads = "(?=.*[0-9])(?=.*[A-Za-z])" if is_single_case else ""
        return value.rlike(
            f"^{lookaheads}[{re.escape(self.alphabet)}]{{{self.min_length},}}$"
        )


# Ordered from the smallest alphabet to the largest. The first matching encoding is used.
ENCODINGS = (
    Encoding("base16", DIGITS + LOWER[:6], 16),
    Encoding("base16", DIGITS + UPPER[:6], 16),
    Encoding("base32", UPPER + DIGITS[2:8], 20),
    Encoding("base36", DIGITS + UPPER, 24),
    Encoding("base36", DIGITS + LOWER, 24),
    Encoding("base62", DIGITS + UPPER + LOWER, 20),
    Encoding("base64", UPPER + LOWER + DIGITS + "+/", 20),
    Encoding("base64", UPPER + LOWER + DIGITS + "-_", 20),
)


def infer_encoding(value: Column) -> Column:
    """Return the `name` and `alphabet` of the first matching encoding, or null if none matches."""
    return F.coalesce(
        *(
            F.when(
                encoding.fits(value),
                F.struct(
                    F.lit(encoding.name).alias("name"),
                    F.lit(encoding.alphabet).alias("alphabet"),
                ),
            )
            for encoding in ENCODINGS
        )
    )


def p_values(value: Column, alphabet: Column) -> Column:
    """Return each test's p-value under the null hypothesis that the string is uniformly random.

    `symbols` and `classes` are chi-squared tests of uniformity over individual symbols and over
    character classes (uppercase, lowercase, other). `runs` counts transitions between the two
    halves of the alphabet, and `serial` tests the correlation between adjacent symbols.
    """

    def compute_p_values(deviations: Column) -> Column:
        n_pairs = F.size(deviations) - 1
        products = F.zip_with(
            F.slice(deviations, 1, n_pairs),
            F.slice(deviations, 2, n_pairs),
            lambda a, b: a * b,
        )
        n_sign_changes = F.size(F.filter(products, lambda product: product < 0))
        runs_z = (F.abs(n_sign_changes - n_pairs / 2) - 0.5) / F.sqrt(n_pairs / 4)
        variance = (F.pow(F.length(alphabet), 2) - 1) / 12
        serial_z = F.abs(_array_sum(products)) / (variance * F.sqrt(n_pairs))
        return F.struct(
            _symbol_uniformity_p_value(value, alphabet).alias("symbols"),
            _class_uniformity_p_value(value, alphabet).alias("classes"),
            F.least(F.lit(1.0), 2 * _normal_tail(runs_z)).alias("runs"),
            F.least(F.lit(1.0), 2 * _normal_tail(serial_z)).alias("serial"),
        )

    midpoint = (F.length(alphabet) + 1) / 2
    return let(
        F.transform(F.split(value, ""), lambda s: F.instr(alphabet, s) - midpoint),
        compute_p_values,
    )


def combined_p_value(value: Column, alphabet: Column) -> Column:
    """Return the Bonferroni-corrected minimum of the `p_values`."""
    return let(
        p_values(value, alphabet),
        lambda p: F.least(
            F.lit(1.0), 4 * F.least(p.symbols, p.classes, p.runs, p.serial)
        ),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _symbol_uniformity_p_value(value: Column, alphabet: Column) -> Column:
    """Return the p-value of a chi-squared test for uniform symbol frequencies.

    Short strings leave most bins empty, so the degrees of freedom are chosen to match the
    statistic's exact skewness.
    """
    n = F.length(value).cast("double")
    k = F.length(alphabet)
    counts = F.transform(
        F.split(alphabet, ""), lambda s: n - F.length(F.replace(value, s))
    )
    statistic = k / n * _array_sum(F.transform(counts, lambda count: count * count)) - n
    variance = 2 * (k - 1) * (n - 1) / n
    third_moment = 2 * variance * (k + 2 * n - 6) / n
    return let(
        8 * F.pow(variance, 3) / F.pow(third_moment, 2),
        lambda dof: _chi_squared_tail(
            dof + (statistic - (k - 1)) * F.sqrt(2 * dof / variance), dof
        ),
    )


def _class_uniformity_p_value(value: Column, alphabet: Column) -> Column:
    def chi_squared_term(pattern: str) -> Column:
        proportion = F.regexp_count(alphabet, F.lit(pattern)) / F.length(alphabet)
        observed = F.regexp_count(value, F.lit(pattern))
        return let(
            proportion * F.length(value),
            lambda expected: F.try_divide(F.pow(observed - expected, 2), expected),
        )

    terms = F.array_compact(
        F.array(*map(chi_squared_term, ("[A-Z]", "[a-z]", "[^A-Za-z]")))
    )
    return let(
        terms, lambda terms: _chi_squared_tail(_array_sum(terms), F.size(terms) - 1)
    )


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper-tail probability.

    Uses Wilson and Hilferty (1931): the cube root of the statistic is approximately normal.
    """
    variance = 2 / (9 * dof)
    return _normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal upper-tail probability.

    Uses Börjesson and Sundberg (1979), which is accurate to 0.3% even in the extreme tail.
    """

    def upper_tail(z: Column) -> Column:
        density = F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        tail_probability = density / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        return F.when(z >= 0, tail_probability).otherwise(1 - tail_probability)

    return let(z_score, upper_tail)
