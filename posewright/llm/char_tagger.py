"""A character-level bidirectional LSTM with a CRF layer (Lample et al., 2016), in NumPy.

As in the paper, the input and forget gates are coupled. Softsign replaces tanh, which is four times as
expensive on CPUs without wide SIMD units.

Equal-length windows are processed in batches. The window (batch) axis comes last, so every operation in a
time step runs over contiguous memory, and both directions advance in the same step.
Tags use the BIO scheme: 0 is outside any span; entity type ``k`` begins with ``2k + 1`` and continues with ``2k + 2``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from posewright.llm.batches import RaggedArray, is_utf8_char_start
from posewright.llm.learning import Weights, random_weights

OUTSIDE_TAG = 0
EMBEDDING_DIM = 7
# Symbols 0-255 are UTF-8 lead bytes, followed by the tagger's alphabet. 0x80 is never a lead byte, so it can pad.
PADDING_BYTE = 0x80
WINDOW, OVERLAP = 384, 64
WINDOWS_PER_STEP = 512
# The input at which softsign equals 0.5, chosen to roughly match tanh.
HALF_WAY = 0.5


@dataclass(frozen=True)
class CharTagger:
    """BiLSTM-CRF tagger that embeds each character by its UTF-8 lead byte.

    The lead byte identifies an ASCII character exactly and otherwise indicates the script. Each character in the
    sorted ``alphabet`` adds its own embedding; other non-ASCII characters are represented by their script alone.
    """

    kinds: tuple[str, ...]
    weights: Weights
    alphabet: str = ""

    @classmethod
    def untrained(
        cls,
        kinds: tuple[str, ...],
        alphabet: str,
        hidden_size: int,
        rng: np.random.Generator,
    ) -> CharTagger:
        num_tags = 1 + 2 * len(kinds)
        weights = {
            "embedding": random_weights(rng, 0.3, EMBEDDING_DIM, 256),
            "letters": np.zeros((EMBEDDING_DIM, len(alphabet)), np.float32),
            # One matrix per direction, mapping the previous hidden state, the embedding and a bias term to the
            # forget gate, output gate and candidate state.
            "gates": random_weights(
                rng, 0.15, 2, 3 * hidden_size, hidden_size + EMBEDDING_DIM + 1
            ),
            "emission": random_weights(rng, 0.3, num_tags, 2 * hidden_size),
            "emission_bias": np.zeros((num_tags, 1), np.float32),
            "transitions": np.zeros((num_tags, num_tags), np.float32),
        }
        weights["gates"][:, :hidden_size, -1] = np.linspace(0, 1, hidden_size)
        return cls(kinds, weights, alphabet)

    def symbols_of(self, texts: RaggedArray) -> RaggedArray:
        """Encode UTF-8 texts as one symbol ID per code point."""
        lead_bytes = texts.where(is_utf8_char_start(texts.values))
        symbols = lead_bytes.values.astype(np.uint16)
        if self.alphabet:
            char_codes = _encode_non_ascii(texts.values)
            alphabet_indices = np.searchsorted(self._spellings, char_codes)
            in_alphabet = (
                self._spellings.take(alphabet_indices, mode="clip") == char_codes
            )
            symbols[np.flatnonzero(lead_bytes.values >= 0xC0)[in_alphabet]] = (
                256 + alphabet_indices[in_alphabet]
            )
        return RaggedArray(symbols, lead_bytes.offsets)

    def tag(self, symbols: RaggedArray) -> dict[int, np.ndarray]:
        """Return tag sequences, keyed by row index, for rows where any window contains a predicted span.

        Overlapping windows are decoded independently. Adjacent paths are joined where they agree closest to the
        middle of their overlap, so spans are not split at window boundaries.
        """
        if not self.kinds:
            return {}
        windows = symbols.windows(WINDOW, WINDOW - OVERLAP, PADDING_BYTE)
        paths = np.zeros(windows.values.shape, np.uint8)
        for start in range(0, len(paths), WINDOWS_PER_STEP):
            batch_slice = slice(start, start + WINDOWS_PER_STEP)
            paths[batch_slice] = self.decode(
                self.emissions(windows.values[batch_slice])
            )
        tagged_rows = np.unique(windows.owners[paths.any(axis=1)]).tolist()
        lengths = symbols.lengths
        return {
            row: _merge_window_paths(paths[slice(*windows.offsets[row : row + 2])])[
                : lengths[row]
            ]
            for row in tagged_rows
        }

    def emissions(self, windows: np.ndarray) -> np.ndarray:
        """Return emission scores indexed by (position, tag, window)."""
        emissions = self.weights["emission"] @ self._outputs(windows)
        emissions += self.weights["emission_bias"]
        return emissions

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag path for each window using Viterbi decoding."""
        transitions = (
            self.weights["transitions"]
            - self.weights["transitions"][OUTSIDE_TAG, OUTSIDE_TAG]
        )
        paths = np.zeros((emissions.shape[2], len(emissions)), np.uint8)
        # Skip windows where no tag's best transitions offset its emission deficit: the best path is all OUTSIDE_TAG.
        max_gains = transitions.max(axis=0) + np.maximum(transitions[:, OUTSIDE_TAG], 0)
        margins = [
            (emissions[:, tag] - emissions[:, OUTSIDE_TAG]).max(axis=0) + max_gains[tag]
            for tag in range(1, len(max_gains))
        ]
        candidate_windows = np.flatnonzero(np.max(margins, axis=0) >= 0)
        if len(candidate_windows):
            scores = emissions.take(candidate_windows, axis=2)
            for t in range(1, len(scores)):
                scores[t] += (scores[t - 1][:, None] + transitions[:, :, None]).max(
                    axis=0
                )
            next_transitions = 0
            for t in reversed(range(len(scores))):
                paths[candidate_windows, t] = tags = (
                    scores[t] + next_transitions
                ).argmax(axis=0)
                next_transitions = transitions[:, tags]
        return paths

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, Weights]:
        """Return the summed negative log-likelihood of ``tags`` with and without transitions, and its gradients.

        The second term makes the emissions discriminative on their own, so most windows can skip Viterbi decoding.
        """
        tape = []
        outputs = self._outputs(windows, tape)
        emissions = self.weights["emission"] @ outputs + self.weights["emission_bias"]
        loss, grad_emissions, grad_transitions = _crf_gradients(
            emissions, self.weights["transitions"], tags.T
        )
        aux_loss, aux_grad_emissions, _ = _crf_gradients(
            emissions, np.zeros_like(grad_transitions), tags.T
        )
        grad_emissions += aux_grad_emissions
        return loss + aux_loss, {
            **self._through_time(
                windows, tape, self.weights["emission"].T @ grad_emissions
            ),
            "emission": (grad_emissions @ outputs.transpose(0, 2, 1)).sum(axis=0),
            "emission_bias": grad_emissions.sum(axis=(0, 2))[:, None],
            "transitions": grad_transitions,
        }

    @cached_property
    def _spellings(self) -> np.ndarray:
        return _encode_non_ascii(np.frombuffer(self.alphabet.encode(), np.uint8))

    def _outputs(self, windows: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return BiLSTM outputs indexed by (position, unit, window). ``tape`` records values for backpropagation."""
        gate_weights = self.weights["gates"]
        hidden_size, (batch_size, seq_len) = gate_weights.shape[1] // 3, windows.shape
        byte_embedding = self.weights["embedding"]
        embedding = np.hstack(
            [
                byte_embedding,
                byte_embedding[:, self._spellings >> 24] + self.weights["letters"],
            ]
        )
        embedded = embedding.T.take(windows.T, axis=0).transpose(0, 2, 1).copy()
        outputs = np.empty((seq_len, 2 * hidden_size, batch_size), gate_weights.dtype)
        inputs = np.zeros((2, gate_weights.shape[2], batch_size), gate_weights.dtype)
        cell = np.zeros((2, hidden_size, batch_size), gate_weights.dtype)
        inputs[:, -1] = 1
        # Put the gate axis first so that each operation below runs over contiguous memory.
        weights_by_gate = np.stack(np.split(gate_weights, 3, axis=1))
        preactivations, activations = np.empty(
            (2, 3, 2, hidden_size, batch_size), gate_weights.dtype
        )
        (forget_gate, output_gate, candidate), gate_values, hidden = (
            activations,
            activations[:2],
            np.empty_like(cell),
        )
        for t in range(seq_len):
            inputs[0, hidden_size:-1], inputs[1, hidden_size:-1] = (
                embedded[t],
                embedded[-1 - t],
            )
            _softsign(
                np.matmul(weights_by_gate, inputs, out=preactivations), out=activations
            )
            gate_values += 1
            gate_values *= 0.5
            if tape is not None:
                tape.append((inputs.copy(), activations.copy(), cell.copy()))
            cell -= candidate
            cell *= forget_gate
            cell += candidate
            inputs[:, :hidden_size] = np.multiply(
                output_gate, _softsign(cell, out=hidden), out=hidden
            )
            outputs[t, :hidden_size], outputs[-1 - t, hidden_size:] = hidden
        return outputs

    def _through_time(
        self, windows: np.ndarray, tape: list, grad_outputs: np.ndarray
    ) -> Weights:
        gate_weights = self.weights["gates"]
        hidden_size = gate_weights.shape[1] // 3
        inputs, activations, prev_cell = map(np.stack, zip(*tape))
        forget_gate, output_gate, candidate = activations.swapaxes(0, 1)
        cell_activation = _softsign(candidate + forget_gate * (prev_cell - candidate))
        grad_outputs = np.stack(
            [grad_outputs[:, :hidden_size], grad_outputs[::-1, hidden_size:]], axis=1
        )
        dhidden_dcell = output_gate * _softsign_derivative(cell_activation)
        # Derivatives of the cell state (hidden state for the output gate) with respect to each pre-activation.
        dcell_dforget = (
            _softsign_derivative(2 * forget_gate - 1) / 2 * (prev_cell - candidate)
        )
        dhidden_doutput = (
            _softsign_derivative(2 * output_gate - 1) / 2 * cell_activation
        )
        grad_gates = np.concatenate(
            [
                dcell_dforget,
                dhidden_doutput,
                _softsign_derivative(candidate) * (1 - forget_gate),
            ],
            axis=2,
        )

        grad_inputs = np.empty_like(inputs)
        grad_hidden_next = 0
        grad_cell_next = 0
        for t in reversed(range(len(tape))):
            grad_hidden = grad_outputs[t] + grad_hidden_next
            grad_cell = grad_hidden * dhidden_dcell[t] + grad_cell_next
            grad_gates[t] *= np.concatenate([grad_cell, grad_hidden, grad_cell], axis=1)
            grad_inputs[t] = gate_weights.transpose(0, 2, 1) @ grad_gates[t]
            grad_hidden_next = grad_inputs[t, :, :hidden_size]
            grad_cell_next = grad_cell * forget_gate[t]

        symbols = np.stack([windows.T, windows.T[::-1]], axis=1).ravel()
        grad_embedded = (
            grad_inputs[:, :, hidden_size:-1]
            .transpose(2, 0, 1, 3)
            .reshape(EMBEDDING_DIM, -1)
        )
        lead_bytes = np.append(np.arange(256), self._spellings >> 24)
        return {
            "embedding": np.stack(
                [np.bincount(lead_bytes[symbols], grad, 256) for grad in grad_embedded]
            ),
            "letters": np.stack(
                [
                    np.bincount(symbols, grad, len(lead_bytes))[256:]
                    for grad in grad_embedded
                ]
            ),
            "gates": (grad_gates @ inputs.transpose(0, 1, 3, 2)).sum(axis=0),
        }


def _encode_non_ascii(utf8: np.ndarray) -> np.ndarray:
    """Pack each non-ASCII character's bytes, zero-padded to four, into an integer that sorts in code point order."""
    starts = np.flatnonzero(utf8 >= 0xC0)
    first, second, third, fourth = (
        utf8.take(starts + offset, mode="clip").astype(np.int64) for offset in range(4)
    )
    return (
        first << 24
        | second << 16
        | (first >= 0xE0) * third << 8
        | (first >= 0xF0) * fourth
    )


def _softsign(x: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    out = np.abs(x, out=out)
    out += HALF_WAY
    return np.divide(x, out, out=out)


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of softsign from its output values."""
    return (1 - np.abs(activations)) ** 2 / HALF_WAY


def _crf_gradients(emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray):
    """Compute the CRF loss and its emission and transition gradients with the scaled forward-backward algorithm."""
    shifted = emissions - emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(shifted, dtype=float)
    exp_transitions = np.exp(transitions, dtype=float)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    scales = np.empty_like(exp_emissions[:, :1])
    for t in range(len(exp_emissions)):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
    exp_emissions /= scales
    for t in reversed(range(1, len(exp_emissions))):
        backward[t - 1] = exp_transitions @ (exp_emissions[t] * backward[t])

    one_hot_tags = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        float
    )
    observed_counts = (one_hot_tags[:-1] @ one_hot_tags[1:].transpose(0, 2, 1)).sum(
        axis=0
    )
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_emissions * backward)[1:].transpose(0, 2, 1)
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (shifted * one_hot_tags).sum()
        - (transitions * observed_counts).sum()
    )
    # Round so that tiny probabilities do not become subnormal floats, which make arithmetic very slow.
    return (
        loss,
        (forward * backward - one_hot_tags).round(12).astype(emissions.dtype),
        expected_counts - observed_counts,
    )


def _merge_window_paths(paths: np.ndarray) -> np.ndarray:
    """Merge the paths of a row's consecutive windows into a single tag sequence."""
    tails = paths[:-1, -OVERLAP:]
    heads = paths[1:, :OVERLAP]
    positions = np.arange(OVERLAP)
    splice_points = (
        np.abs(positions - OVERLAP // 2) + OVERLAP * (tails != heads)
    ).argmin(axis=1)
    paths[1:, :OVERLAP] = np.where(positions < splice_points[:, None], tails, heads)
    return np.concatenate([paths[:-1, :-OVERLAP].ravel(), paths[-1]])
