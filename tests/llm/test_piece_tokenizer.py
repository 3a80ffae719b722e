"""Ids of texts put together from remembered pieces."""

from __future__ import annotations

import os
import random

from tickvault.llm.token_files import PieceTokenizer


def _tokenizer() -> PieceTokenizer:
    return PieceTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_pieces_give_the_ids_of_whole_texts():
    # Made-up texts: white space, signs and letters of many kinds in any order.
    parts = [*" " * 9, *"\n" * 4, *"\t\r\v\f\x00\x1c\x85\xa0     　'.,;:!?()<>|_-\"«»“”’—…éàß×÷²½",
             "é", "'s", "'ll", "don't", "the", "The", "12", "٣", "日本語", "привет", "ა", "ấn", "🙂", "<|endoftext|>", "<|endof", "text|>"]
    choose, tokenizer = random.Random(5), _tokenizer()
    for _ in range(40):
        texts = ["".join(choose.choices(parts, k=choose.randrange(30))) for _ in range(200)]
        want = [e.ids for e in tokenizer.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [ids.tolist() for ids in tokenizer.encode([t.encode() for t in texts])] == want


def test_words_are_learned_once_whatever_signs_and_lines_surround_them():
    tokenizer = _tokenizer()
    tokenizer.encode([b"One two. Three, four\nOne"])
    known = len(tokenizer.number)
    tokenizer.encode([b"One, two, four. two\nThree\nOne four, two."])
    assert len(tokenizer.number) <= known + 1  # only "Three" without a space before it is new
