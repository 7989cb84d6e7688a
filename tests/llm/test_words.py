"""Tests for vectorised word splitting and chunking against pure Python equivalents."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.tasks import iter_chunk_slices
from duebook.llm.words import Words

TEXTS = st.lists(
    st.none() | st.text("aaabé\0\U0001f3e0\xa0 \n\x0c", max_size=60), max_size=6
)


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_ngram_hashes_match_iff_words_match(texts, size):
    word_lists = [(text or "").encode().split() for text in texts]
    expected = [
        tuple(words[i : i + size]) for words in word_lists for i in range(len(words))
    ]
    hashes = Words.between_spaces(pa.array(texts, pa.string())).grams(size).tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    texts = ["x" * i + "y" + "x" * (39 - i) for i in range(40)]
    assert len(set(Words.between_spaces(pa.array(texts)).hashes.tolist())) == 40


def test_normalisation_ignores_case_and_punctuation_and_preserves_offsets():
    text = "«Été», “NO.1”—\U0001f3e0x。end"
    words = Words.normalised(pa.array(["été no", text]))
    assert [
        text[slice(*words.span(i, i))] for i in range(2, 7)
    ] == "Été NO 1 🏠x end".split()
    assert words.hashes[:2].tolist() == words.hashes[2:4].tolist()


@given(TEXTS)
@settings(deadline=None)
def test_chunk_slices_cover_each_text_exactly_once(texts):
    chunks = iter_chunk_slices(pa.array(texts, pa.string()), size=20)
    assert [text for chunk in chunks for text in texts[chunk]] == texts
