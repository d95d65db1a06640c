"""Segmentation lattice for one text chunk, with best-path scores as a max-plus transfer matrix.

The state at a chunk boundary is the piece that covers the preceding character. Adjacent chunks
share the text around their boundary, so they enumerate the same states in the same order.
"""

import re
from collections.abc import Sequence
from itertools import accumulate, pairwise

import numpy as np

from demandlab.llm.tokens.piece_model import PieceModel

Piece = tuple[int, int]


class Lattice:
    """All segmentations of ``text[start:end]``, given normalized context on both sides.

    All paths converge at word starts. The span between the first and last word start adds the same
    score to every path, so the transfer matrix depends only on the chunk's prefix and suffix.
    """

    def __init__(self, model: PieceModel, text: str, start: int, end: int):
        self._model, self._text = model, text
        self._entries, self._exits = self._states(start), self._states(end)
        word_starts = [
            m.start() for m in re.compile(model.word_starts).finditer(text, start, end)
        ]
        self._meets = [(pos, pos) for pos in word_starts[:1] + word_starts[-1:]]

    def transfer_matrix(self) -> np.ndarray:
        """Score the best path from each entry state to each exit state, up to a constant."""
        if not self._meets:
            return self._scores(self._entries, self._exits)
        first, last = self._meets
        return max_plus(
            self._scores(self._entries, [first]), self._scores([last], self._exits)
        )

    @property
    def whole_words(self) -> str:
        """The text between the first and last word start, where all paths converge."""
        return self._text[self._meets[0][0] : self._meets[1][0]] if self._meets else ""

    def backtrace(self, entry: int, exit: int, word_ids: np.ndarray) -> np.ndarray:
        """Return the token ids on the best path from ``entry`` (exclusive) to ``exit`` (inclusive).

        ``word_ids`` holds the token ids of :attr:`whole_words`.
        """
        source = self._entries[entry]
        target = self._exits[exit]
        if not self._meets:
            return self._path(source, target)
        first, last = self._meets
        return np.concatenate(
            [self._path(source, first), word_ids, self._path(last, target)]
        )

    def _states(self, boundary: int) -> list[Piece]:
        """List the states at a boundary. Each end of the text has a single state, an empty piece."""
        if boundary in (0, len(self._text)):
            return [(boundary, boundary)]
        starts = range(max(0, boundary - self._model.longest), boundary)
        return [
            piece
            for start in starts
            for piece in self._pieces(start)
            if piece[1] >= boundary
        ]

    def _pieces(self, start: int) -> list[Piece]:
        return [(start, end) for end in self._model.piece_ends(self._text, start)]

    def _spell(self, piece: Piece) -> str:
        return self._text[piece[0] : piece[1]]

    def _sweep(self, source: Piece, stop: int) -> dict[Piece, tuple[float, Piece]]:
        """Run the Viterbi forward pass; return each reachable piece's best score and predecessor."""
        best = {source: (0.0, source)}
        by_end = {source[1]: [source]}
        for start in range(source[1], stop):
            incoming = [(best[p][0], self._spell(p), p) for p in by_end.pop(start, [])]
            for piece in self._pieces(start) if incoming else []:
                text, step = self._spell(piece), self._model.step_score
                best_edge = max(
                    (score + step(prev, text), p) for score, prev, p in incoming
                )
                if best_edge[0] > -np.inf:
                    best[piece] = best_edge
                    by_end.setdefault(piece[1], []).append(piece)
        if stop in by_end:
            best[stop, stop] = max((best[p][0], p) for p in by_end[stop])
        return best

    def _scores(self, sources: list[Piece], targets: list[Piece]) -> np.ndarray:
        passes = (
            self._sweep(source, max(end for _, end in targets)) for source in sources
        )
        return np.array(
            [[best.get(target, [-np.inf])[0] for target in targets] for best in passes]
        )

    def _path(self, source: Piece, target: Piece) -> np.ndarray:
        best = self._sweep(source, target[1])
        path = [target]
        while path[-1] != source:
            path.append(best[path[-1]][1])
        steps = (step for step in pairwise(map(self._spell, reversed(path))) if step[1])
        return np.array(
            [token for step in steps for token in self._model.ids_of(*step)], np.int32
        )


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus product of two adjacent spans' matrices. The product is associative."""
    return (left[:, :, None] + right).max(axis=1)


def find_best_path_states(
    matrices: Sequence[np.ndarray], entry: int, exit: int
) -> list[int]:
    """Return the state at each boundary on a best path through consecutive spans."""
    prefix_scores = list(
        accumulate(matrices[1:-1], max_plus, initial=matrices[0][[entry]])
    )
    states = [exit]
    for scores, matrix in reversed(list(zip(prefix_scores, matrices[1:]))):
        states.append(int((scores[0] + matrix[:, states[-1]]).argmax()))
    return [entry, *reversed(states)]
