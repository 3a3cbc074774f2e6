"""Tests that word-by-word encoding produces the same token IDs as encoding the full text."""

import os
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from cellmeter.llm.queries import WORD_BPE_FILE
from cellmeter.llm.tokenizing import TextEncoder

TEXT_FRAGMENTS = [
    "",
    " ",
    "\n",
    "word",
    "Word",
    "J",
    "\u030c",
    ".",
    "?",
    "'s",
    "7",
    "é",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.mark.parametrize("keeps_case", [False, True])
def test_matches_tokenizer_for_combinations_of_case_punctuation_accents_and_special_tokens(
    keeps_case,
):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / WORD_BPE_FILE)
    )
    if keeps_case:
        tokenizer.normalizer = normalizers.NFC()
    texts = list(map("".join, product(TEXT_FRAGMENTS, repeat=4)))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert (
        TextEncoder(tokenizer.to_str(), 1, by_word=True)
        .encode(pa.array(texts))
        .to_pylist()
        == expected
    )
