"""Ids from known chunks equal the library's ids of the running text."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tripkit.llm import tokens
from tripkit.llm.tokens import Encoder

PIECES = ["The", "the,", "it's", "'s", "don't.", " ", "  ", "\n", "\t", "\r\n", "\xa0", " ", "\x1c", "\x85", "é", "é", "́", "ΑΣ", "Σ.", "İ", "ß", "日本。",
          "12,", "3.5", "...", "!?", "<|endoftext|>", "<|startoftext|>", "𝒳y", "a|b", "Åx.", "K", "ǅ,", "ªb", "²"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_same_ids_as_running_text(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    own, library = Encoder(path), Tokenizer.from_file(path)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.lists(st.one_of(st.sampled_from(PIECES), st.just(" "), st.text(max_size=3)), max_size=12).map("".join), max_size=4))
    def check(texts):
        ids, lengths = own.encode([*texts, None])
        expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
        assert lengths.tolist() == [*map(len, expected), 0]
        assert ids.tolist() == [i for own_ids in expected for i in own_ids]

    check()
    ids, lengths = own.encode_with_end(["", "a"], 7)
    assert ids[0] == 7 and ids[-1] == 7 and lengths.tolist()[0] == 1


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_known_words_are_not_encoded_again(name, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    own, library = Encoder(path), Tokenizer.from_file(path)
    own.encode(["some words here and more  words:\nsome %%% - here"])
    text = "some words  here%%% and more words: here"
    expected = library.encode(text, add_special_tokens=False).ids
    own.encode(["a%%%"])
    monkeypatch.setattr(own, "_library", None)
    monkeypatch.setattr(own, "_model", None, raising=False)
    assert own.encode([text])[0].tolist() == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_stay_when_rare_words_are_dropped(name, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    monkeypatch.setattr(tokens, "KNOWN", 20)
    own, library = Encoder(path), Tokenizer.from_file(path)
    for k in range(30):
        text = f"The common Words, number{k} and {'x' * k}y. <|ENDOFTEXT|>"  # made up for the test; not the end mark, which is in lower case
        assert own.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(own._index) < 60


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_with_equal_hashes_or_long_names_keep_their_own_ids(name, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    monkeypatch.setattr(tokens, "SPREAD", np.array([[1], [0], [0]], np.uint64))  # only the first eight bytes tell pieces apart
    own, library = Encoder(path), Tokenizer.from_file(path)
    text = " ".join(f"{'abcdefgh' * k}{end}" for k in range(1, 5) for end in ("", "one", "two", "one"))
    for _ in range(3):
        assert own.encode([text, text])[0].tolist() == 2 * library.encode(text, add_special_tokens=False).ids


def test_accented_words_are_known_before_any_mark(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own, library = Encoder(path), Tokenizer.from_file(path)
    own.encode(["un café là , . %%%", "a, a. a%%%"])
    text = "un café, là. café%%% là, café."
    expected = library.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(own, "_library", None)
    assert own.encode([text])[0].tolist() == expected
