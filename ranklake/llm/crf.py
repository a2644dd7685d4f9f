"""A linear-chain conditional random field with two tags: outside (0) and inside (1) a span.

Sequences are concatenated into one chain, each followed by a separator token whose tag is forced to outside.
"""

import math
from dataclasses import dataclass
from itertools import cycle

import numpy as np

from ranklake.llm.arrays import batch_slices
from ranklake.llm.training import Adam

_MAX_MARGIN = 40.0
_TOKENS_PER_STEP = 2**17


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with `weights` of hashed token features for the inside tag, and `transitions` scores for tag pairs."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(
        self, features: np.ndarray, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's marginal probability of the inside tag, and the expected transition counts.

        `tokens` and `offsets` hold the sequences as a ragged array. Each token is a row index into `features`.
        """
        odds = np.exp(
            np.clip(
                self.weights[features].sum(axis=1, dtype=np.float64),
                -_MAX_MARGIN,
                _MAX_MARGIN,
            )
        )
        inside_probs, expected_counts = forward_backward(
            np.insert(odds[tokens], offsets[1:], 0.0), np.exp(self.transitions)
        )
        return (
            np.delete(inside_probs, offsets[1:] + np.arange(len(offsets) - 1)),
            expected_counts,
        )

    def gradients(
        self,
        features: np.ndarray,
        tokens: np.ndarray,
        offsets: np.ndarray,
        tags: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the tags' negative log-likelihood: expected counts minus observed counts."""
        inside_probs, expected_counts = self.marginals(features, tokens, offsets)
        residuals = np.repeat(
            np.bincount(tokens, inside_probs - tags, len(features)), features.shape[1]
        )
        padded_tags = np.insert(tags.astype(np.int64), offsets, 0)
        observed_counts = np.bincount(
            2 * padded_tags[:-1] + padded_tags[1:], minlength=4
        ).reshape(2, 2)
        return (
            np.bincount(features.ravel(), residuals, len(self.weights)),
            expected_counts - observed_counts,
        )


def train_crf(
    features: np.ndarray,
    tokens: np.ndarray,
    offsets: np.ndarray,
    tags: np.ndarray,
    num_buckets: int,
    steps: int = 120,
    learning_rate: float = 0.3,
    l2_penalty: float = 0.1,
) -> LinearChainCRF:
    """Train a CRF by maximizing the log-likelihood of `tags`, minus `l2_penalty` times half the squared weight norm.

    Feature 0 means no feature. Weights are learned only for features of tokens that share a feature with an inside token.
    """
    prior = math.log((tags.sum() + 1) / (len(tags) + 1000))
    weights = np.zeros(num_buckets, np.float32)
    transitions = np.array([[0.0, prior], [0.0, prior]])
    if not tags.any():
        return LinearChainCRF(weights, transitions)

    shares_feature = (np.isin(features, features[tokens[tags]]) & (features > 0)).any(
        axis=1
    )
    active_features, features = np.unique(
        np.insert(features[shares_feature], 0, 0, axis=0), return_inverse=True
    )
    tokens = (np.cumsum(shares_feature) * shares_feature)[tokens]
    model = LinearChainCRF(np.zeros(len(active_features)), transitions)
    optimizer = Adam([model.weights[1:], transitions])
    batches = list(batch_slices(offsets, _TOKENS_PER_STEP))
    for step, batch in zip(range(steps), cycle(batches)):
        batch_offsets = offsets[batch.start : batch.stop + 1]
        token_slice = slice(batch_offsets[0], batch_offsets[-1])
        grad_weights, grad_transitions = model.gradients(
            features,
            tokens[token_slice],
            batch_offsets - batch_offsets[0],
            tags[token_slice],
        )
        grad_weights += l2_penalty / len(batches) * model.weights
        optimizer.step(
            [grad_weights[1:], grad_transitions], learning_rate * (1 - step / steps)
        )
    weights[active_features] = model.weights
    return LinearChainCRF(weights, transitions)


def forward_backward(
    odds: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the exact marginals of a chain that starts outside and ends with a separator, whose `odds` are 0.

    `odds` is each token's ratio of inside to outside potential, and `transitions` holds the pairwise potentials.
    """
    forward = _forward_messages(odds, transitions) * odds
    backward = _forward_messages(odds[::-1], transitions.T)[::-1]
    prefix_odds = np.append(0.0, forward)[:-1]
    suffix_odds = odds * backward
    (out_to_out, out_to_in), (in_to_out, in_to_in) = transitions
    inv_norm = 1 / (
        out_to_out
        + out_to_in * suffix_odds
        + prefix_odds * (in_to_out + in_to_in * suffix_odds)
    )
    to_inside = inv_norm * suffix_odds
    pair_sums = np.array(
        [
            [inv_norm.sum(), to_inside.sum()],
            [(inv_norm * prefix_odds).sum(), (to_inside * prefix_odds).sum()],
        ]
    )
    return to_inside * (out_to_in + in_to_in * prefix_odds), pair_sums * transitions


def _forward_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute each token's forward message from all preceding tokens, as odds of the inside tag.

    The recursion is vectorized across blocks of the chain. The first pass finds how each block maps an incoming
    message to an outgoing one, and the second reruns the recursion with the actual incoming messages.
    """
    block_size = max(1, math.isqrt(len(odds)) // 4)
    odds_by_step = (
        np.pad(odds, (0, -len(odds) % block_size)).reshape(-1, block_size).T.copy()
    )
    (out_to_out, out_to_in), (in_to_out, in_to_in) = transitions
    outside, inside = np.repeat(np.eye(2)[:, :, None], odds_by_step.shape[1], axis=2)
    for step_odds in odds_by_step:
        inside = inside * step_odds
        outside, inside = (
            out_to_out * outside + in_to_out * inside,
            out_to_in * outside + in_to_in * inside,
        )
        scale = 1 / (outside[0] + outside[1])
        outside, inside = outside * scale, inside * scale

    incoming = [out_to_in / out_to_out]
    for a, b, c, d in np.concatenate([outside, inside]).T.tolist():
        incoming.append((c + d * incoming[-1]) / (a + b * incoming[-1]))

    messages = np.empty_like(odds_by_step)
    message = np.array(incoming[:-1])
    for step, step_odds in enumerate(odds_by_step):
        messages[step] = message
        belief = message * step_odds
        message = (out_to_in + in_to_in * belief) / (out_to_out + in_to_out * belief)
    return messages.T.ravel()[: len(odds)]
