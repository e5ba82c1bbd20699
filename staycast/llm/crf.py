"""A linear-chain conditional random field with binary inside/outside span tags.

Only the score difference between the tags matters, so each token has a single emission score, for the inside tag.
Sequences start and end in the outside state. Every span is therefore entered and exited exactly once, and a single
inside-to-inside weight parameterizes all transitions.
"""

from dataclasses import dataclass
from functools import cached_property
from math import isqrt

import numpy as np

from staycast.llm import arrays
from staycast.llm.learning import minimise_lbfgs, prior_logit

FEATURE_BITS = 22
_MAX_SCORE = 30.0


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transition: float
) -> tuple[np.ndarray, float, float]:
    """Run exact inference on a batch of sequences.

    Returns each token's marginal probability of the inside tag, the expected number of inside-to-inside
    transitions, and the log partition function. The last two are summed over all sequences.
    """
    # Concatenate all sequences into one chain, with an outside-only sentinel token before and after each.
    positions = np.arange(len(emissions)) + arrays.offsets_to_row_indices(offsets) + 1
    factors = np.zeros(len(emissions) + len(offsets))
    factors[positions] = np.exp(np.clip(emissions, -_MAX_SCORE, _MAX_SCORE))
    transition_factor = np.exp(np.clip(transition, -_MAX_SCORE, _MAX_SCORE))

    forward = _compute_forward_odds(factors, transition_factor)[positions]
    backward = _compute_forward_odds(factors[::-1], transition_factor)[::-1][
        positions + 1
    ]
    both_inside = forward * backward * transition_factor
    total = 1 + forward + backward + both_inside
    return (
        (forward + both_inside) / total,
        float((both_inside / total).sum()),
        float(np.log1p(forward).sum()),
    )


def _compute_forward_odds(factors: np.ndarray, transition_factor: float) -> np.ndarray:
    """Compute ``odds[t] = factors[t] * (1 + transition_factor * odds[t - 1]) / (1 + odds[t - 1])``, starting from 0.

    Each step is a linear map of the (outside, inside) weights, so the recursion runs as a blocked prefix scan.
    One pass composes the maps within each block, which gives the odds at every block's start. A second pass runs
    the recursion from those odds. Both passes are vectorized across blocks.
    """
    block_size = max(isqrt(len(factors)) // 4, 1)
    steps = (
        np.pad(factors, (0, -len(factors) % block_size))
        .reshape(-1, block_size)
        .T.copy()
    )
    outside, inside = np.eye(2)[:, :, None].repeat(steps.shape[1], axis=2)
    for step in steps:
        outside, inside = outside + inside, step * (
            outside + transition_factor * inside
        )
        scale = 1 / outside[0]
        outside *= scale
        inside *= scale

    initial_odds = [0.0]
    for outside_slope, inside_intercept, inside_slope in zip(
        outside[1].tolist(), *inside.tolist()
    ):
        initial_odds.append(
            (inside_intercept + inside_slope * initial_odds[-1])
            / (1 + outside_slope * initial_odds[-1])
        )

    odds = np.array(initial_odds[:-1])
    for step in steps:
        step *= (1 + transition_factor * odds) / (1 + odds)
        odds = step
    return steps.T.ravel()[: len(factors)]


@dataclass(frozen=True)
class LinearChainCRF:
    """A fitted CRF: weights of the hashed features seen in training, bias, and inside-to-inside weight (``stay``)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    stay: float

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's inside-tag probability. ``features`` has one column of feature indices per token."""
        return forward_backward(
            self._table[features].sum(axis=0, dtype=float) + self.bias,
            offsets,
            self.stay,
        )[0]

    @cached_property
    def _table(self) -> np.ndarray:
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[self.features] = self.weights
        return table


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    l2_penalty: float = 0.1,
    max_iter: int = 60,
) -> LinearChainCRF:
    """Fit a CRF by minimising the negative log-likelihood plus ``l2_penalty / 2`` times the sum of squared weights.

    Features that occur only once, outside any span, are uninformative and are dropped.
    """
    is_active = np.bincount(features.ravel(), minlength=1 << FEATURE_BITS) > 1
    is_active[features[:, tags]] = True
    num_features = int(is_active.sum())
    columns = np.where(
        is_active, np.cumsum(is_active, dtype=np.int32) - 1, np.int32(num_features)
    )[features]
    num_transitions = int(tags.sum()) - len(arrays.runs(tags, offsets)[0])

    def sum_per_parameter(
        token_values: np.ndarray, transition_total: float
    ) -> np.ndarray:
        feature_totals = sum(
            np.bincount(column, token_values, num_features)[:num_features]
            for column in columns
        )
        return np.append(feature_totals, [token_values.sum(), transition_total])

    # Precondition with scales that shrink with feature frequency, which converges in far fewer iterations.
    scales = (1 + sum_per_parameter(np.full(len(tags), 0.01), num_transitions)) ** -0.5

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params * scales
        emissions = (
            sum(map(np.append(weights[:num_features], 0).take, columns)) + weights[-2]
        )
        if max(emissions.max(initial=0), weights[-1]) > _MAX_SCORE:
            return np.inf, params
        marginals, expected_transitions, log_partition = forward_backward(
            emissions, offsets, weights[-1]
        )
        loss = (
            log_partition
            - emissions[tags].sum()
            - weights[-1] * num_transitions
            + l2_penalty / 2 * weights @ weights
        )
        return (
            loss,
            (
                sum_per_parameter(
                    marginals - tags, expected_transitions - num_transitions
                )
                + l2_penalty * weights
            )
            * scales,
        )

    initial_weights = np.append(np.zeros(num_features), [prior_logit(tags), 0.0])
    weights = minimise_lbfgs(objective, initial_weights / scales, max_iter) * scales
    return LinearChainCRF(
        np.flatnonzero(is_active).astype(np.int32),
        weights[:-2].astype(np.float32),
        *weights[-2:].tolist()
    )
