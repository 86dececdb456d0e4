"""Token ids of text pieces, remembered per worker and laid out for whole blocks at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from campusflow.llm.words import byte_hashes, ragged


class PieceIds:
    """Ids of each distinct piece, encoded once while remembered.

    ``encode`` turns a list of distinct pieces into all their ids, one after
    the other, and the number of ids of each.  Pieces are recognised by a
    64-bit hash of their bytes.  The memory is emptied when it holds ``most``
    pieces, so it stays bounded on any input; forgotten pieces are simply
    encoded again.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 400_000):
        self.encode, self.most = encode, most
        self._forget()

    def _forget(self) -> None:
        self.index: dict[int, int] = {}
        self.ends = np.zeros(1 << 12, np.int64)
        self.ids = np.zeros(1 << 14, np.uint32)

    def _learn(self, hashes: list[int], pieces: list[str]) -> None:
        known = len(self.index)
        ids, counts = self.encode(pieces)
        used = int(self.ends[known - 1]) if known else 0
        while len(self.ends) < known + len(counts):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        while len(self.ids) < used + len(ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ends[known: known + len(counts)] = used + np.cumsum(counts)
        self.ids[used: used + len(ids)] = ids
        self.index.update(zip(hashes, range(known, known + len(counts))))

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces ``data[start:end]``, one after the other, and the number of ids of each piece."""
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if len(self.index) > self.most:
            self._forget()
        hashes = byte_hashes(data, starts, ends)
        order = np.argsort(hashes)
        ranked = hashes[order]
        new = np.ones(len(ranked), bool)
        new[1:] = ranked[1:] != ranked[:-1]
        inverse = np.empty(len(order), np.int64)
        inverse[order] = np.cumsum(new) - 1
        keys, sample = ranked[new].tolist(), order[new]
        unknown = [i for i, key in enumerate(keys) if key not in self.index]
        if unknown:
            raw, at = data.tobytes(), sample[unknown]
            self._learn([keys[i] for i in unknown],
                        [raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        slots = np.fromiter(map(self.index.__getitem__, keys), np.int64, len(keys))
        firsts = np.where(slots > 0, self.ends[slots - 1], 0)
        counts = (self.ends[slots] - firsts)[inverse]
        return self.ids[ragged(firsts[inverse], counts)], counts
