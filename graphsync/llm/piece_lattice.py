"""SentencePiece vocabulary and the segmentation lattice for a batch of texts."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

# The symbol SentencePiece uses to represent a space.
SPACE_SYMBOL = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
# Shift in the Zipf-Mandelbrot law: the piece of rank r has probability proportional to 1 / (r + shift).
RANK_SHIFT = 2.7


class Vocabulary:
    """The byte strings and log-probabilities of the pieces in a SentencePiece model with byte fallback.

    Unigram models provide their own log-probabilities. BPE scores only rank the pieces, so
    probabilities are derived from the ranks. Texts are not normalized, which makes every encoding
    reversible. ``path`` defaults to a model in the TOKENIZER_DIR directory.
    """

    def __init__(self, path: str | None = None):
        model = SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(model.is_byte(self.byte_ids.tolist())):
            raise ValueError("the model must have byte fallback")
        self.prefix = b" " if model.normalize("a").startswith(SPACE_SYMBOL) else b""

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece
            for piece in range(len(model))
            if not any(check(piece) for check in special_checks)
        ]
        id_to_bytes = {
            piece: model.id_to_piece(piece).replace(SPACE_SYMBOL, " ").encode()
            for piece in normal_ids
        }
        fallback = {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids.tolist())
        }
        self.spellings = pa.array(
            [
                id_to_bytes.get(piece) or fallback.get(piece, b"")
                for piece in range(len(model))
            ]
        )
        self.lengths = pc.binary_length(self.spellings).to_numpy()

        scores = np.array(model.get_score(normal_ids), np.float64)
        if np.array_equal(scores, scores.round()):
            rank_weights = 1 / (np.arange(len(normal_ids)) + RANK_SHIFT)
            scores = np.log(rank_weights / rank_weights.sum())
        self.log_probs = np.full(len(model), scores.min())
        self.log_probs[normal_ids] = scores
        self._index(id_to_bytes)

    def _index(self, id_to_bytes: dict[int, bytes]) -> None:
        """Build the trie. Transitions are keyed by state * 256 + byte, and transition n leads to state n + 1."""
        transitions: dict[int, int] = {}
        state_to_piece: dict[int, int] = {}
        self.joinable = np.zeros((256, 256), bool)
        for piece, piece_bytes in id_to_bytes.items():
            state = 0
            for byte in piece_bytes:
                state = transitions.setdefault(state * 256 + byte, len(transitions) + 1)
            state_to_piece[state] = piece
            self.joinable[list(piece_bytes[:-1]), list(piece_bytes[1:])] = True
        self.steps = pd.Index(list(transitions))
        self.piece_of_state = np.array(
            [state_to_piece.get(state, -1) for state in range(len(transitions) + 1)],
            np.int32,
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of IDs to bytes, skipping control, null and out-of-range IDs."""
        values = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(values, 0), pc.less(values, len(self.spellings))),
            values,
            None,
        )
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0))).astype(
            np.int32
        )
        pieces = pa.ListArray.from_arrays(
            offsets, self.spellings.take(valid_ids).fill_null(b""), mask=ids.is_null()
        )
        joined = pc.binary_join(pieces, b"")
        without_prefix = pc.binary_replace_slice(joined, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(joined, self.prefix), without_prefix, joined)


class Lattice:
    """All segmentations of a batch of texts, with the exact probability of each edge given its source node.

    A segmentation's probability is proportional to the product of its piece probabilities, each raised
    to the power ``alpha``. Texts are split into segments between adjacent bytes that no piece contains
    as a pair. Segments are independent, so identical ones share nodes. Positions are byte offsets into
    the concatenated texts, and each node's edges are numbered consecutively, longest piece first.
    """

    def __init__(self, vocabulary: Vocabulary, texts: list[bytes], alpha: float):
        self.bounds = np.cumsum([0, *map(len, texts)])
        data = np.frombuffer(b"".join(texts), np.uint8)
        self.is_cut = np.ones(len(data) + 1, bool)
        self.is_cut[1:-1] = ~vocabulary.joinable.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        self.is_cut[self.bounds] = True
        boundaries = np.flatnonzero(self.is_cut)
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, *map(pa.py_buffer, (boundaries, data))],
        )
        encoded = segments.dictionary_encode()

        sizes = pc.binary_length(encoded.dictionary).to_numpy()
        ends = np.cumsum(sizes)
        segment_bytes = np.frombuffer(encoded.dictionary.buffers()[2] or b"", np.uint8)[
            : sizes.sum()
        ]
        remaining = np.repeat(ends, sizes) - np.arange(len(segment_bytes))
        # Order nodes by distance to the segment end so that each distance is a contiguous slice.
        positions = np.argsort(
            remaining.astype(np.min_scalar_type(sizes.max(initial=0))), kind="stable"
        )
        position_to_node = np.empty(len(positions), np.int32)
        position_to_node[positions] = np.arange(len(positions))
        shift = ends[encoded.indices.to_numpy()] - boundaries[1:]
        self.node_at = position_to_node.take(
            np.repeat(shift, np.diff(boundaries)) + np.arange(len(data))
        )

        self.first_edge, self.piece = _match_pieces(
            vocabulary, segment_bytes, positions, remaining[positions]
        )
        self.length = vocabulary.lengths.take(self.piece)
        self.log_chance = alpha * vocabulary.log_probs.take(self.piece)
        self._normalize(positions, remaining[positions])
        self.chance = np.exp(self.log_chance)
        # Each node's last edge absorbs any probability mass lost to rounding.
        self.chance[self.first_edge[1:] - 1] = np.inf

    def walk(self, starts: np.ndarray, uniform_draws: np.ndarray) -> np.ndarray:
        """Sample a path from each start to the end of its segment, using one uniform draw per position.

        Returns the edge sampled at each position, or -1 where no edge starts.
        """
        sampled_edges = np.full(len(self.node_at), -1, np.int32)
        while starts.size:
            edges = self.first_edge.take(self.node_at.take(starts))
            residual = uniform_draws.take(starts) - self.chance.take(edges)
            pending, residual = _apply_mask(
                residual >= 0, np.arange(len(edges)), residual
            )
            while pending.size:
                edges[pending] = next_edges = edges.take(pending) + 1
                residual -= self.chance.take(next_edges)
                pending, residual = _apply_mask(residual >= 0, pending, residual)
            sampled_edges[starts] = edges
            starts = starts + self.length.take(edges)
            [starts] = _apply_mask(~self.is_cut.take(starts), starts)
        return sampled_edges

    def _normalize(self, positions: np.ndarray, remaining: np.ndarray) -> None:
        """Run the backward pass: weight each edge by all paths that continue from it, then normalize per node."""
        degrees = np.diff(self.first_edge)
        targets = np.where(
            self.length == np.repeat(remaining, degrees),
            -1,
            np.repeat(positions, degrees) + self.length,
        )
        backward_scores = np.zeros(len(positions) + 1)
        level_offsets = np.flatnonzero(np.diff(remaining, prepend=0, append=0))
        for low, high in zip(level_offsets, level_offsets[1:]):
            edges = slice(self.first_edge[low], self.first_edge[high])
            log_weights = self.log_chance[edges] + backward_scores[targets[edges]]
            log_norm = np.logaddexp.reduceat(
                log_weights, self.first_edge[low:high] - edges.start
            )
            backward_scores[positions[low:high]] = log_norm
            self.log_chance[edges] = log_weights - np.repeat(
                log_norm, degrees[low:high]
            )


def _apply_mask(mask: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """Filter each array by the mask. This is several times faster than boolean indexing for irregular masks."""
    indices = np.flatnonzero(mask)
    return [array.take(indices) for array in arrays]


def _match_pieces(
    vocabulary: Vocabulary,
    segment_bytes: np.ndarray,
    positions: np.ndarray,
    remaining: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the trie from all nodes at once and return each node's first edge and each edge's piece ID."""
    nodes = np.arange(len(positions))
    states = np.zeros(len(positions), np.int64)
    degrees = np.zeros(len(positions), np.int32)
    matches = []
    while nodes.size:
        next_bytes = segment_bytes[len(matches) :].take(positions.take(nodes))
        states = vocabulary.steps.get_indexer(states * 256 + next_bytes) + 1
        pieces = vocabulary.piece_of_state.take(states)
        matches.append(_apply_mask(pieces >= 0, nodes, pieces))
        degrees[matches[-1][0]] += 1
        nodes, states = _apply_mask(
            (states > 0) & (remaining.take(nodes) > len(matches)), nodes, states
        )

    # Fall back to a single-byte piece at positions where no piece matches.
    degrees = np.maximum(degrees, 1)
    first_edge = np.append(0, np.cumsum(degrees))
    edge_to_piece = np.repeat(vocabulary.byte_ids[segment_bytes[positions]], degrees)
    next_slot = first_edge[:-1].copy()
    for nodes, pieces in reversed(matches):
        edge_to_piece[next_slot[nodes]] = pieces
        next_slot[nodes] += 1
    return first_edge, edge_to_piece
