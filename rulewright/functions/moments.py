"""Frequency-weighted aggregates: each row holds a number and its count (`n`).

The variance and median also read the columns `center`, `low` and `high`, which are
precomputed by `operators.common.anchors`.
"""

# Relative tolerance: a sum below this fraction of the sum of absolute values is treated as rounding error.
CANCELLATION = 1e-13


def count_where(condition: str) -> str:
    """Count the occurrences that satisfy `condition`."""
    return f"coalesce(sum(IF({condition}, n, 0)), 0)"


def denoised_sum(term: str) -> str:
    """Sum the terms, returning exactly 0 if they cancel, regardless of summation order."""
    return f"IF(abs(sum({term})) < {CANCELLATION} * sum(abs({term})), 0D, sum({term}))"


def total(number: str) -> str:
    return denoised_sum(f"{number} * n")


def _occurrences(number: str) -> str:
    return count_where(f"{number} IS NOT NULL")


def is_constant(number: str) -> str:
    return f"min({number}) = max({number})"


def mean(number: str) -> str:
    return f"IF({is_constant(number)}, min({number}), try_divide({total(number)}, {_occurrences(number)}))"


def geometric_mean(number: str) -> str:
    """Compute the geometric mean of the positive values, or 0 if any value is 0."""
    mean_log = f"try_divide(sum(ln({number}) * n), {count_where(f'{number} > 0')})"
    return f"IF(bool_or({number} = 0), 0D, exp({mean_log}))"


def variance(number: str, *, sample: bool = False) -> str:
    """Compute the variance, shifting by `center` to preserve precision for large values with a small spread."""
    count = _occurrences(number)
    deviation = f"({number} - center)"
    sum_squares = f"sum({deviation} * {deviation} * n) - try_divide(pow(sum({deviation} * n), 2), {count})"
    clamped_sum_squares = f"CASE WHEN {is_constant(number)} THEN 0D WHEN {count} > 0 THEN greatest({sum_squares}, 0D) END"
    return f"try_divide({clamped_sum_squares}, {count} - {int(sample)})"


def running_variance(number: str, *, sample: bool = False) -> str:
    """Compute the unweighted variance in a single pass; exactly 0 if all values are equal."""
    is_zero = f"count({number}) > {int(sample)} AND {is_constant(number)}"
    return f"IF({is_zero}, 0D, {'var_samp' if sample else 'var_pop'}({number}))"


def mean_minus(number: str, baseline: str) -> str:
    """Subtract the aggregate `baseline` from the mean, shifting by `center` to avoid catastrophic cancellation."""
    return f"(max(center) - {baseline} + try_divide(sum(({number} - center) * n), {_occurrences(number)}))"


def clamp_to_bounds(number: str) -> str:
    """Clamp the number to [`low`, `high`]. This does not change the median."""
    return f"CASE WHEN {number} < low THEN low WHEN {number} > high THEN high ELSE {number} END"


def median(number: str) -> str:
    """Compute the exact median, with memory bounded by the number of distinct values in [`low`, `high`]."""
    return f"percentile({clamp_to_bounds(number)}, 0.5, n)"
