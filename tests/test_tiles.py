import numpy as np
import pytest
from crashlens.operators.tiles import Tiles, tiled


def _places(rows, seed=3):
    """Made up: two spread-out features and one of two values."""
    draw = np.random.default_rng(seed)
    x = np.column_stack([draw.normal(size=(rows, 2)), draw.integers(0, 2, rows)]).astype(float)
    return x[tiled(x)]


@pytest.mark.parametrize("rows", [1, 64, 65, 5_000, 70_001])
def test_every_level_of_tiles_covers_all_rows(rows):
    x = _places(rows)
    tiles, ones = Tiles(x), np.ones(rows)
    assert (tiles.gathered(np.add, ones) == tiles.sizes).all()
    for start, stop in zip(tiles.first, tiles.first[1:]):
        assert tiles.sizes[start:stop].sum() == rows
    whole, answers, single = tiles.settle(lambda middle, half: (middle[:, 0] > 0, np.abs(middle[:, 0]) > half[:, 0]))
    assert (tiles.spread(whole, answers, single, x[single, 0] > 0) == (x[:, 0] > 0)).all()
