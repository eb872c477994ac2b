"""A conditional random field on the DOM tree.

Every element is a wrapper (an ancestor of content), content or boilerplate. The potential between
a parent and a child is the product of two factors computed from the child's features:

- the transition probability of the child's state given the parent's;
- evidence for the child's state, weighted by its share of the page's text, so that many small
  comments cannot outweigh the element that contains them.

Sum-product message passing, with an upward and a downward pass, gives the exact marginals.
"""

from dataclasses import dataclass

import numpy as np

from featuresieve.llm.dom_features import DomForest, element_features

WRAPPER, CONTENT, BOILERPLATE = range(3)

# Rows are parent states. Children of boilerplate must also be boilerplate.
_TRANSITION_MASK = np.array([[0, 0, 0], [0, 0, 0], [-np.inf, -np.inf, 0]], np.float32)
_ELEMENT_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class TreeModel:
    """Tree CRF with ``weights[feature, parent state or 3 for the evidence, state]``.

    Use ``numpy.save`` to persist the weights.
    """

    weights: np.ndarray

    def content_marginals(self, forest: DomForest) -> np.ndarray:
        """Return the probability that each element is content."""
        features = element_features(forest)
        batches = np.array_split(features, len(features) // _ELEMENT_BATCH_SIZE + 1)
        scores = np.concatenate(
            [np.tensordot(batch, self.weights, 1) for batch in batches]
        )
        potentials, _ = _log_potentials(forest, scores)
        return _column_sums(pair_marginals(forest, potentials))[:, CONTENT]

    @classmethod
    def fit(cls, forest: DomForest, n_steps: int, penalty: float) -> "TreeModel":
        """Maximise the L2-regularised log-likelihood of the labels using Adam."""
        features = element_features(forest).astype(np.float32)
        observed = _labelled_pairs(forest)
        weights = np.zeros((features.shape[1], 4, 3), np.float32)
        first_moment = np.zeros_like(weights)
        second_moment = np.zeros_like(weights)
        for step in range(1, n_steps + 1):
            potentials, transitions = _log_potentials(
                forest, np.tensordot(features, weights, 1)
            )
            residuals = observed - pair_marginals(forest, potentials)
            transition_grad = residuals - _row_sums(residuals) * np.exp(transitions)
            evidence_grad = _column_sums(residuals) * forest.page_share[:, None]
            score_grad = np.concatenate(
                [transition_grad, evidence_grad[:, None]], axis=1
            )
            gradient = np.tensordot(features.T, score_grad, 1) - penalty * weights

            first_moment = 0.8 * first_moment + 0.2 * gradient
            second_moment = 0.9 * second_moment + 0.1 * gradient**2
            step_size = 0.3 * (1 - step / (n_steps + 1)) / (1 - 0.8**step)
            weights += (
                step_size
                * first_moment
                / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-3)
            )
        return cls(weights)


def pair_marginals(forest: DomForest, log_potentials: np.ndarray) -> np.ndarray:
    """Return P(parent state, element state) per element. A root's parent counts as a wrapper."""
    child_messages = np.zeros(log_potentials.shape[:2], log_potentials.dtype)
    marginals = np.empty_like(log_potentials)
    for level in reversed(forest.levels):
        joint = log_potentials[level] + child_messages[level, None, :]
        message = _log_row_sums(joint)
        marginals[level] = np.exp(joint - message)
        for state in range(3):
            np.add.at(
                child_messages[:, state], forest.parent[level], message[:, state, 0]
            )

    marginals[forest.levels[0], WRAPPER + 1 :] = 0
    for level in forest.levels[1:]:
        marginals[level] *= _column_sums(marginals[forest.parent[level]])[:, :, None]
    return marginals


def _log_potentials(
    forest: DomForest, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log potentials and the log transition probabilities."""
    transitions = scores[:, :3] + _TRANSITION_MASK
    transitions -= _log_row_sums(transitions)
    return transitions + scores[:, 3:] * forest.page_share[:, None, None], transitions


def _labelled_pairs(forest: DomForest) -> np.ndarray:
    has_content = forest.in_subtree(forest.is_content) > 0
    states = np.select(
        [forest.is_content, has_content], [CONTENT, WRAPPER], BOILERPLATE
    )
    parent_states = states[forest.parent]
    parent_states[forest.levels[0]] = WRAPPER
    one_hot = np.zeros((len(states), 3, 3), np.float32)
    one_hot[np.arange(len(states)), parent_states, states] = 1
    return one_hot


# NumPy is slow to reduce axes of length three, so these sums are unrolled.
def _row_sums(matrices: np.ndarray) -> np.ndarray:
    return matrices[..., 0:1] + matrices[..., 1:2] + matrices[..., 2:3]


def _column_sums(matrices: np.ndarray) -> np.ndarray:
    return matrices[:, 0] + matrices[:, 1] + matrices[:, 2]


def _log_row_sums(matrices: np.ndarray) -> np.ndarray:
    row_max = np.maximum(
        np.maximum(matrices[..., 0:1], matrices[..., 1:2]), matrices[..., 2:3]
    )
    return row_max + np.log(_row_sums(np.exp(matrices - row_max)))
