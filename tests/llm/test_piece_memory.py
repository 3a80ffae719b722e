"""Memory of the pieces that a tokenizer remembers."""

from __future__ import annotations

import sys

from tickvault.llm.token_files import PieceTokenizer, _Numbers


def test_remembered_pieces_do_not_double_the_dictionary():
    numbers = _Numbers()
    for i in range(PieceTokenizer.MOST + 50_000):  # the pieces of the last texts come on top
        numbers[str(i)]
    assert sys.getsizeof(numbers) < 40_000_000
