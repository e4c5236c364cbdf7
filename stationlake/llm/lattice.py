"""Segmentation lattices for scoring words against a subword vocabulary."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from stationlake.llm.arrays import (
    from_string_buffers,
    positions_within_groups,
    to_string_buffers,
    iter_text_blocks,
)

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
_WORD_BLOCK_BYTES = 1 << 20
_LATTICE_BLOCK_BYTES = 64 << 10


def read_piece_scores(model_file: str) -> dict[bytes, float]:
    """Read pieces and log weights from a SentencePiece model, mapping ``WORD_START`` to a space.

    Unigram scores are already log probabilities. BPE models store integer merge ranks instead,
    which are converted to log weights using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if np.array_equal(scores, scores.round()):
        scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
    pieces = (model.id_to_piece(i).replace(WORD_START, " ").encode() for i in ids)
    return dict(zip(pieces, scores))


@dataclass(frozen=True)
class Vocabulary:
    """A byte trie of subword pieces with their prior probabilities.

    ``steps`` stores ``256 * node + byte`` for each trie edge. Edge ``i`` leads to node ``i + 1``,
    and ``piece_at[i]`` is the id of the piece ending there, or negative if there is none.
    ``seams[a, b]`` marks a boundary shared by all segmentations: byte ``b`` starts a character and
    never follows byte ``a`` within a piece.
    """

    steps: pd.Index
    piece_at: np.ndarray
    prior: np.ndarray
    seams: np.ndarray

    @classmethod
    def from_scores(cls, scores: dict[bytes, float]) -> "Vocabulary":
        """Build a vocabulary with ids in input order, appending missing bytes to cover any text."""
        min_score = min(scores.values(), default=0.0)
        scores = dict(scores)
        for byte in range(256):
            scores.setdefault(bytes([byte]), min_score)
        transitions, piece_by_node = {}, {}
        boundaries = np.tile(np.arange(256) >> 6 != 0b10, (256, 1))
        for piece_id, piece in enumerate(scores):
            node = 0
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            piece_by_node[node] = piece_id
            for pair in pairwise(piece):
                boundaries[pair] = False
        piece_at = np.array(
            [piece_by_node.get(node, -1) for node in transitions.values()], np.int32
        )
        log_weights = np.fromiter(scores.values(), float)
        prior = np.exp(log_weights - np.logaddexp.reduce(log_weights))
        return cls(pd.Index(list(transitions)), piece_at, prior, boundaries)


def log_likelihoods(
    words: pa.Array, vocabulary: Vocabulary, log_weights: np.ndarray
) -> np.ndarray:
    """Return each word's natural log likelihood, marginalised over all segmentations."""
    log_probs = np.zeros(len(words))
    for word_indices, lattice in _build_lattices(words, vocabulary):
        np.add.at(log_probs, word_indices, lattice.log_likelihoods(log_weights))
    return log_probs


def expected_pieces(
    words: pa.Array, counts: np.ndarray, vocabulary: Vocabulary, log_weights: np.ndarray
) -> np.ndarray:
    """Return the expected count of each piece, given the word frequencies in ``counts``."""
    piece_counts = np.zeros(len(log_weights))
    for word_indices, lattice in _build_lattices(words, vocabulary):
        piece_counts += lattice.expected_pieces(log_weights, counts[word_indices])
    return piece_counts


def _build_lattices(
    words: pa.Array, vocabulary: Vocabulary
) -> Iterator[tuple[np.ndarray, "_Lattice"]]:
    """Split words into byte runs and yield ``(word index of each run, lattice)`` per block.

    Words are prefixed with a space and split at the boundaries in ``vocabulary.seams``. A word's
    lattice is the concatenation of its runs' lattices, so text without spaces, such as Chinese or
    base64, needs no more steps or memory per block than prose.
    """
    for rows, block in iter_text_blocks(words, _WORD_BLOCK_BYTES):
        offsets, data = to_string_buffers(pc.binary_join_element_wise(" ", block, ""))
        is_boundary = np.pad(vocabulary.seams[data[:-1], data[1:]], 1)
        is_boundary[offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        for run_slice, runs in iter_text_blocks(
            from_string_buffers(data, run_offsets), _LATTICE_BLOCK_BYTES
        ):
            word_indices = (
                np.searchsorted(offsets, run_offsets[run_slice], side="right") - 1
            )
            yield rows.start + word_indices, _Lattice(runs, vocabulary)


class _Lattice:
    """A segmentation lattice over a batch of byte runs, with one arc per piece occurrence.

    A run's nodes are the positions before, between and after its bytes. The forward and backward
    passes are vectorised across runs and advance one position at a time.
    """

    def __init__(self, runs: pa.Array, vocabulary: Vocabulary):
        offsets, data = to_string_buffers(runs)
        sizes = np.diff(offsets)
        run_ids = np.repeat(np.arange(len(runs)), sizes)
        start = np.arange(len(data))
        bytes_left = offsets[1:][run_ids] - start
        node = np.zeros_like(start)
        depth = 0
        arcs = []
        while len(start):
            edge = vocabulary.steps.get_indexer(256 * node + data[start + depth])
            depth += 1
            start, edge = start[edge >= 0], edge[edge >= 0]
            piece_ids = vocabulary.piece_at[edge]
            match_starts = start[piece_ids >= 0]
            arcs.append((match_starts, match_starts + depth, piece_ids[piece_ids >= 0]))
            can_extend = bytes_left[start] > depth
            start = start[can_extend]
            node = edge[can_extend] + 1
        arc_starts, arc_ends, self.piece = map(np.concatenate, zip(*arcs))
        self.run = run_ids[arc_starts]
        self.source, self.target = arc_starts + self.run, arc_ends + self.run
        self.first = offsets[:-1] + np.arange(len(runs))
        self.last = self.first + sizes
        self.place = positions_within_groups(sizes + 1).astype(
            np.min_scalar_type(sizes.max())
        )

    def log_likelihoods(self, log_weights: np.ndarray) -> np.ndarray:
        return self._sweep(log_weights[self.piece], forward=True)[self.last]

    def expected_pieces(
        self, log_weights: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        weights = log_weights[self.piece]
        alpha = self._sweep(weights, forward=True)
        beta = self._sweep(weights, forward=False)
        log_posterior = (
            alpha[self.source]
            + weights
            + beta[self.target]
            - alpha[self.last][self.run]
        )
        return np.bincount(
            self.piece, np.exp(log_posterior) * counts[self.run], len(log_weights)
        )

    def _sweep(self, weights: np.ndarray, forward: bool) -> np.ndarray:
        """Return the forward or backward log probability of each node within its run."""
        source, target = (
            (self.source, self.target) if forward else (self.target, self.source)
        )
        log_probs = np.full(len(self.place), -np.inf)
        log_probs[self.first if forward else self.last] = 0.0
        position = self.place[source]
        step = position if forward else position.max() - position
        order = np.argsort(step, kind="stable")
        source = source[order]
        target = target[order]
        weights = weights[order]
        for start, end in pairwise(np.append(0, np.cumsum(np.bincount(step)))):
            nodes = target[start:end]
            incoming = log_probs[source[start:end]] + weights[start:end]
            log_probs[nodes] = np.logaddexp(log_probs[nodes], incoming)
        return log_probs
