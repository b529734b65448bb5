"""The efficient frontier of a few candidate funds, by the critical-line algorithm.

Without short positions, the weights of least risk for a wanted return change linearly between *corner
portfolios*, at which a fund enters or leaves the mix.  The corners describe the whole frontier, so it is
computed once and every investor's portfolio is read off between two of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Frontier:
    """Corner portfolios by rising return: from the one of least risk to the fund with the highest return."""

    returns: np.ndarray
    weights: np.ndarray  # one row for each corner
    variances: np.ndarray
    next_covariances: np.ndarray  # of each corner with the next (the last one: with itself)


def corner_portfolios(mean: np.ndarray, covariance: np.ndarray) -> Frontier:
    """Follow the frontier down from the highest return.

    For a trade-off ``t`` between return and risk, the weights of the funds in the mix are linear in ``t``, and so is
    how much every other fund would add.  The next corner is where the first weight reaches 0 or the first other fund
    becomes worthwhile.  Funds without risk of their own, or equal ones, get a negligible variance to tell them apart.
    """
    n = len(mean)
    scale = max(float(np.trace(covariance)) / n, 1e-12)
    risk = covariance + np.diag(scale * 1e-9 * (1 + np.arange(n) / n))
    # Of funds with the same highest return, the frontier ends at the mix of least risk; start with the calmest.
    first = min(range(n), key=lambda i: (-mean[i], risk[i, i], i))
    mix, tradeoff, moved = [first], np.inf, -1
    corners = [np.eye(n)[first]]
    for _ in range(20 * n + 20):
        inner = np.linalg.solve(risk[np.ix_(mix, mix)], np.stack([np.ones(len(mix)), mean[mix]], axis=1))
        ones, means = inner.T
        base, slope = ones / ones.sum(), means - ones * (means.sum() / ones.sum())  # weights = base + tradeoff * slope
        level = np.array([1 / ones.sum(), -means.sum() / ones.sum()])  # what a fund must add, in the same terms
        events = []
        for i, b, s in zip(mix, base, slope, strict=True):
            if s > 0 and len(mix) > 1 and i != moved:  # falls with the trade-off
                events.append((-b / s, i))
        for i in set(range(n)).difference(mix):
            b, s = risk[i, mix] @ base - level[0], risk[i, mix] @ slope - mean[i] - level[1]
            if s < 0 and i != moved:
                continue
            if s > 0:
                events.append((-b / s, i))
        at, fund = max((e for e in events if e[0] <= tradeoff * (1 + 1e-9) + 1e-15), default=(0.0, -1))
        at = min(max(at, 0.0), tradeoff)
        weights = np.zeros(n)
        weights[mix] = np.maximum(base + at * slope, 0)
        corners.append(weights / weights.sum())
        if at <= 0 or fund < 0:
            break
        mix = [i for i in mix if i != fund] if fund in mix else [*mix, fund]
        tradeoff, moved = at, fund
    weights = np.array(corners[::-1])
    returns = weights @ mean
    keep = np.r_[True, np.diff(np.maximum.accumulate(returns)) > 1e-15]
    weights, returns = weights[keep], returns[keep]
    products = weights @ covariance @ weights.T
    following = np.minimum(np.arange(len(returns)) + 1, len(returns) - 1)
    return Frontier(returns, weights, np.diag(products), products[np.arange(len(returns)), following])
