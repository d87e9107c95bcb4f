import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words_of
from tillhouse.llm.text import Words, iter_text_slices

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "é", "\0", "語", " ", "\n", "\t", "\x1c", "\xa0", "x" * 7, "y" * 23]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert [
        tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, texts))
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_slices_cover_all_texts_and_split_after_oversized_text():
    texts = pa.array(["x" * 300, None, "x" * 5000, "", "x" * 300])
    assert list(iter_text_slices(texts, 1000)) == [slice(0, 3), slice(3, 5)]
    assert list(iter_text_slices(texts[:0])) == []
