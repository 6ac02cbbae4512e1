"""Rows in nested tiles of neighbours, so that a question about rows is settled for whole tiles where that is possible.

The smallest tiles hold ``TILE_ROWS`` rows, and each larger one holds ``FAN`` of the next smaller. A question starts at the
largest tiles and goes down only where a tile's bounding box leaves the answer open. So most of the work lies along
the borders between answers and grows more slowly than the rows. The answers stay exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

TILE_ROWS, FAN, MOST_TOP_TILES = 64, 8, 16
# Boxes judged at once, so that what is worked out for them stays in the processor's cache.
BOXES = 256


def tiled(x: np.ndarray) -> np.ndarray:
    """An order of the rows in which every tile lies close together: parts are halved along their widest feature."""
    done, uncut = [], [np.arange(len(x))]
    while uncut:
        part = uncut.pop()
        if len(part) <= TILE_ROWS:
            done.append(part)
            continue
        own, size = x[part], TILE_ROWS
        while size * FAN < len(part):
            size *= FAN
        # Full tiles go first, so that only the last one is short.
        half = -(-len(part) // size) // 2 * size
        order = np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], half)
        uncut += [part[order[half:]], part[order[:half]]]
    return np.concatenate(done)


class Tiles:
    """The tiles of rows in the order of :func:`tiled`, numbered from the smallest to the largest, with their bounding boxes."""

    def __init__(self, x: np.ndarray) -> None:
        self.x, self.counts = x, [-(-len(x) // TILE_ROWS)]
        while self.counts[-1] > MOST_TOP_TILES:
            self.counts.append(-(-self.counts[-1] // FAN))
        self.first = np.cumsum([0, *self.counts])
        low, high = self.gathered(np.minimum, x), self.gathered(np.maximum, x)
        self.middle, self.half = (low + high) / 2, (high - low) / 2
        level = np.repeat(np.arange(len(self.counts)), self.counts)
        rows = TILE_ROWS * FAN ** level
        self.starts = (np.arange(len(level)) - self.first[level]) * rows
        self.sizes = np.minimum(self.starts + rows, len(x)) - self.starts

    def gathered(self, by: np.ufunc, values: np.ndarray) -> np.ndarray:
        """The values of each tile's rows, taken together by a ufunc such as ``np.add``."""
        levels = [by.reduceat(values, np.arange(0, len(values), TILE_ROWS))]
        for _ in self.counts[1:]:
            levels.append(by.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN)))
        return np.concatenate(levels)

    def settle(self, judge: Callable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The tiles that ``judge`` settles as a whole, their answers, and the rows that no such tile holds.

        ``judge`` takes the middles and half widths of boxes. It returns an answer for each, and whether that holds everywhere in it.
        """
        tiles, answers = [], []
        asked = np.arange(self.counts[-1])
        for level in reversed(range(len(self.counts))):
            numbers = asked + self.first[level]
            judged = [judge(self.middle[part], self.half[part]) for part in np.split(numbers, range(BOXES, len(numbers), BOXES))]
            answer, whole = (np.concatenate(v) for v in zip(*judged))
            tiles.append(numbers[whole])
            answers.append(answer[whole])
            fan, below = (FAN, self.counts[level - 1]) if level else (TILE_ROWS, len(self.x))
            asked = (asked[~whole, None] * fan + np.arange(fan)).ravel()
            asked = asked[asked < below]
        return np.concatenate(tiles), np.concatenate(answers), asked

    def spread(self, tiles: np.ndarray, answers: np.ndarray, rows: np.ndarray, own: np.ndarray) -> np.ndarray:
        """One answer per row, from those of whole tiles and of single rows."""
        out, sizes = np.empty(len(self.x), answers.dtype), self.sizes[tiles]
        out[np.repeat(self.starts[tiles] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())] = np.repeat(answers, sizes)
        out[rows] = own
        return out
