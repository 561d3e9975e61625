"""Hidden Markov models: the scaled forward algorithm and Baum-Welch expected counts.

All sequences in a batch are processed together, so each time step is a matrix product. A batch
consists of the concatenated symbols and the length of each sequence, which must be at least 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from herdflow.llm.words import lengths_to_offsets

# Initial probability of each state's dominant transition, and the noise factor for its emissions.
_INITIAL_CONFIDENCE = 0.9
_INITIAL_SPREAD = 2.0


@dataclass(frozen=True)
class HiddenMarkov:
    """HMM parameters: ``start[state]``, ``transitions[from, to]``, ``emissions[symbol, state]``."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def random(cls, states: int, frequencies: np.ndarray) -> "HiddenMarkov":
        """Initialise a model whose emissions are random perturbations of the symbol frequencies.

        Half of the states favour self-transitions, which biases them towards topics and languages.
        The rest alternate in pairs, which biases them towards word order.
        """
        noise = np.random.default_rng(0).standard_normal((len(frequencies), states))
        emissions = _normalise(frequencies[:, None] * _INITIAL_SPREAD**noise, 0)
        successors = np.eye(states)[
            [*range(states // 2), *reversed(range(states // 2, states))]
        ]
        transitions = (
            _INITIAL_CONFIDENCE * successors + (1 - _INITIAL_CONFIDENCE) / states
        )
        return cls(np.full(states, 1 / states), transitions, emissions)

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, pseudo_counts: np.ndarray
    ) -> "HiddenMarkov":
        """Estimate a model from ``expected_counts`` (M-step), smoothed to avoid zero probabilities.

        Each symbol's pseudo-count must be positive and is split across states by their occupancy.
        """
        states = counts.shape[1]
        probs = _normalise(counts[: 1 + states] + 1 / states, 1)
        emit_counts = counts[1 + states :]
        occupancy = _normalise(emit_counts.sum(axis=0) + 1, 0)
        return cls(
            probs[0],
            probs[1:],
            _normalise(emit_counts + np.outer(pseudo_counts, occupancy), 0),
        )

    @property
    def counts_shape(self) -> tuple[int, int]:
        symbols, states = self.emissions.shape
        return 1 + states + symbols, states

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each sequence, marginalised over all state paths."""
        order = np.argsort(-lengths, kind="stable")
        log_probs = np.zeros(len(lengths))
        for _, _, _, scales in self._forward(symbols, lengths, order):
            log_probs[: len(scales)] += np.log10(scales[:, 0])
        return log_probs[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute expected counts with the forward-backward algorithm (E-step).

        Each state's column holds its start count, incoming transition counts and emission counts.
        """
        hmm_f32 = HiddenMarkov(
            *map(np.float32, (self.start, self.transitions, self.emissions))
        )
        steps = list(
            hmm_f32._forward(symbols, lengths, np.argsort(-lengths, kind="stable"))
        )
        states = len(self.start)
        transition_counts = np.zeros((states, states))
        messages = np.empty((0, states), np.float32)
        for _, emit_probs, alphas, scales in reversed(steps):
            num_continuing = len(messages)
            transition_counts += alphas[:num_continuing].T @ messages
            betas = messages @ hmm_f32.transitions.T
            # Convert the alphas in place to state posteriors given the whole sequence.
            alphas[:num_continuing] *= betas
            messages = emit_probs / scales
            messages[:num_continuing] *= betas
        observed = np.concatenate([step[0] for step in steps], dtype=np.int64)
        posteriors = np.empty((states, len(observed)), np.float32)
        np.concatenate([step[2].T for step in steps], axis=1, out=posteriors)
        starts = posteriors[:, : len(lengths)].sum(axis=1)
        emissions = [
            np.bincount(observed, weights, len(self.emissions))
            for weights in posteriors
        ]
        return np.vstack(
            [starts, transition_counts * self.transitions, np.transpose(emissions)]
        )

    def _forward(
        self, symbols: np.ndarray, lengths: np.ndarray, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (symbols, emission probabilities, scaled alphas, scale factors) per time step.

        ``order`` must sort sequences by descending length, so the active ones always form a prefix.
        """
        starts = lengths_to_offsets(lengths)[order]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        priors = self.start[None, :]
        ones = np.ones_like(self.start)[:, None]
        for step, num_active in enumerate(active_counts.tolist()):
            observed = symbols.take(starts[:num_active] + step)
            emit_probs = self.emissions.take(observed, axis=0)
            alphas = priors[:num_active] * emit_probs
            scales = alphas @ ones
            alphas /= scales
            priors = alphas @ self.transitions
            yield observed, emit_probs, alphas, scales


def _normalise(values: np.ndarray, axis: int) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
