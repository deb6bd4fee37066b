import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from encore.llm.bpe import codec, rank_file, token_digests
from encore.llm.flat import chunks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = ["", " ", "  a", "a  \n b ", "don't 'tis '", "'", "!'s", " 's we'll've", "x'", "'r", "'l'll", " a  b　", "١٢٣ ½x²", "日本語テキスト🙂🙂", "é", "=" * 700, "<|endoftext|>"]


@pytest.fixture(scope="module")
def known():
    return tiktoken.Encoding("known", pat_str=PATTERN, mergeable_ranks=codec(rank_file()).ranks, special_tokens={})


def encoded(texts):
    own, out = codec(rank_file()), []
    for chunk in chunks(pa.array(texts, pa.string()), 50):
        ids, counts = own.encode(chunk)
        assert own.decode(ids, counts) == [chunk.text(i) for i in range(len(chunk))]
        out += [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    return out


def test_odd_texts_encode_as_the_public_library_does(known):
    assert encoded(ODD) == [known.encode_ordinary(t) for t in ODD]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.text(), st.text(alphabet="'streveml d \n\tLL1.é")), min_size=1, max_size=5))
def test_any_texts_encode_as_the_public_library_does(known, texts):
    assert encoded(texts) == [known.encode_ordinary(t) for t in texts]


def test_long_words_encode_as_the_public_library_does(known):
    rng = np.random.default_rng(4)
    letters = ["".join(map(chr, rng.choice([*range(97, 123), 233, 26085], size, p=[0.035] * 26 + [0.05, 0.04]))) for size in (600, 5000, 100_000)]
    for text in (*letters, "a" * 3001, "ab" * 2000, "=" * 5003, " " * 1500 + "x", "the" * 900 + "n", "é" * 999, "antidisestablishment" * 70):
        assert encoded([text]) == [known.encode_ordinary(text)]


def test_digests_of_a_table(frame, known):
    rows = [(i, t) for i, t in enumerate([*ODD, None, "a b"])]
    got = {r[0]: tuple(r)[1:] for r in token_digests(frame(rows), rank_file()).collect()}
    for i, t in rows:
        ids = np.array(known.encode_ordinary(t or ""), "<u4")
        assert got[i] == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest())
    assert token_digests(frame([]), rank_file()).count() == 0
