"""Length-dependent compression ratio bounds, fitted to labelled examples."""

from __future__ import annotations

import numpy as np

# Rows of (length in bytes, lower bound, upper bound), interpolated over log length.
Bands = tuple[tuple[int, float, float], ...]

# Minimum number of good examples needed to estimate the expected ratio at a given length.
MIN_EXAMPLES = 30

# Minimum standard deviations between a bound and the expected ratio, even if no good example deviates that much.
_MIN_DEVIATIONS = 3.0
# Cost of rejecting a good text relative to accepting a low-quality one.
_LOSS_WEIGHT = 10
_MIN_SPREAD = 0.001
_HALF_OCTAVE = np.log(2) / 2


def get_band_limits(bands: Bands, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper ratio bounds for each size."""
    lengths, lower, upper = np.array(bands).T
    return _interpolate(sizes, lengths, lower), _interpolate(sizes, lengths, upper)


def classify_ratios(bands: Bands, sizes: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Return -1, 0 or 1 for each ratio below, within or above its band.

    Texts shorter than the smallest length in `bands` always get 0.
    """
    lower, upper = get_band_limits(bands, sizes)
    return ((ratios > upper).astype(np.int32) - (ratios < lower)) * (
        sizes >= bands[0][0]
    )


def fit_bands(
    sizes: np.ndarray, ratios: np.ndarray, is_good: np.ndarray, base_bands: Bands
) -> Bands:
    """Tighten each bound of `base_bands` where doing so separates low-quality examples from good ones.

    Good examples determine the expected ratio and standard deviation at each length, and low-quality examples
    determine the z-score cutoff. Outside the observed length range, a bound can only loosen, in proportion to
    the base bound.
    """
    if is_good.sum() < MIN_EXAMPLES:
        return base_bands
    min_size = sizes[is_good].min()
    max_size = sizes[is_good].max()
    knots = np.unique(
        np.geomspace(
            min_size, max_size, 2 + int(np.log(max_size / min_size) / _HALF_OCTAVE)
        ).round()
    )
    expected, std = np.array(
        [
            _fit_local_ratio(np.log(sizes[is_good] / knot), ratios[is_good])
            for knot in knots
        ]
    ).T
    z_scores = (ratios - _interpolate(sizes, knots, expected)) / _interpolate(
        sizes, knots, std
    )

    lengths = np.union1d(
        knots[knots > base_bands[0][0]], [length for length, _, _ in base_bands]
    )
    lower, upper = get_band_limits(base_bands, lengths)
    clamped_lower, clamped_upper = get_band_limits(
        base_bands, np.clip(lengths, min_size, max_size)
    )
    if lower_cutoff := _find_best_cutoff(-z_scores, is_good):
        fitted = _interpolate(lengths, knots, expected - lower_cutoff * std)
        lower = np.maximum(
            lower, fitted * np.minimum(lower / clamped_lower.clip(_MIN_SPREAD), 1)
        )
    if upper_cutoff := _find_best_cutoff(z_scores, is_good):
        fitted = _interpolate(lengths, knots, expected + upper_cutoff * std)
        upper = np.minimum(upper, fitted * np.maximum(upper / clamped_upper, 1))
    return tuple(zip(map(int, lengths), lower.tolist(), upper.tolist()))


def _interpolate(
    sizes: np.ndarray, lengths: np.ndarray, values: np.ndarray
) -> np.ndarray:
    return np.interp(np.log(np.maximum(sizes, 1)), np.log(lengths), values)


def _fit_local_ratio(offsets: np.ndarray, ratios: np.ndarray) -> tuple[float, float]:
    """Fit a local linear regression around offset zero and return its intercept and residual standard deviation."""
    distances = np.abs(offsets)
    in_window = distances <= max(
        _HALF_OCTAVE, np.partition(distances, MIN_EXAMPLES - 1)[MIN_EXAMPLES - 1]
    )
    design_matrix = np.vander(offsets[in_window], 2)
    coefficients = np.linalg.lstsq(design_matrix, ratios[in_window], rcond=None)[0]
    return coefficients[1], max(
        np.std(ratios[in_window] - design_matrix @ coefficients, ddof=2), _MIN_SPREAD
    )


def _find_best_cutoff(z_scores: np.ndarray, is_good: np.ndarray) -> float | None:
    """Return the z-score rejection cutoff with the highest weighted gain, or None if no gain is positive.

    The cutoff is placed midway between two adjacent scores.
    """
    order = np.argsort(-z_scores, kind="stable")[
        : np.count_nonzero(z_scores > _MIN_DEVIATIONS)
    ]
    gains = np.cumsum(np.where(is_good[order], -_LOSS_WEIGHT, 1))
    if gains.max(initial=0) == 0:
        return None
    best_index = gains.argmax()
    return np.append(z_scores[order], _MIN_DEVIATIONS)[
        best_index : best_index + 2
    ].mean()
