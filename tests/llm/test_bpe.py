import hashlib
import os
import struct
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoplens.llm.bpe import CACHED_CHARS, WORD_FILE, BytePairs, token_digests

PATH = os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)


@pytest.fixture(scope="module")
def theirs():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def ours():
    with open(PATH, encoding="utf-8") as file:
        return BytePairs(file.read())


ODD = ["", " ", "Don't WE'LL 12ab  é é İ ΑΣ ²Ⅷ", "a<|endoftext|>b <|EndOfText|>", "\x1c a\x85b\x1fc\xa0d　e",
       "x" * 5000, "abcde" * 2000, "hahaha" * 999 + "!", "🙂🙃" * 700, "‍́a", "the" * 1500 + " end"]


def check(ours, theirs, text):
    expected = theirs.encode(text, add_special_tokens=False)
    ids = b"".join(ours.encode(text))
    assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == expected.ids
    assert "".join(ours.decode(ids)) == theirs.decode(expected.ids, skip_special_tokens=False)


@pytest.mark.parametrize("text", ODD)
def test_same_ids_and_text_for_odd_texts(ours, theirs, text):
    check(ours, theirs, text)


@settings(max_examples=150, deadline=None)
@given(st.text(st.characters(codec="utf-8", max_codepoint=0x2FFF), max_size=60))
def test_same_ids_for_any_text(ours, theirs, text):
    check(ours, theirs, text)


def test_same_ids_for_every_character(ours, theirs):
    everything = [chr(i) for i in range(1, 0x20000) if not 0xD800 <= i < 0xE000]
    for at in range(0, len(everything), 4096):
        check(ours, theirs, " ".join(f"a{c}b {c}" for c in everything[at:at + 4096]))


def test_memory_for_text_without_blanks_stays_near_its_own_size(ours, theirs):
    def most(text):
        tracemalloc.start()
        assert sum(len(part) for part in ours.encode(text))
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak

    for unit in ("Abc9é", "the"):
        short, long = unit * 40_000, unit * 120_000
        check(ours, theirs, short)
        assert most(long) - most(short) < 8 * (len(long) - len(short))
    assert all(len(chunk) <= CACHED_CHARS for chunk in ours.cache)


@settings(max_examples=30, deadline=None)
@given(st.text("abcehinorst", min_size=1500, max_size=4000))
def test_windows_do_not_change_long_words(ours, theirs, text):
    check(ours, theirs, text)


def test_rows_with_nulls_repeats_and_extra_columns(spark, theirs):
    rows = [(1, "Two words", "x"), (1, "Two words", "y"), (None, None, None), (3, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = sorted(map(tuple, token_digests(docs).collect()), key=str)
    ids = theirs.encode("Two words", add_special_tokens=False).ids
    empty = hashlib.sha256(b"").hexdigest()
    full = (1, len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(theirs.decode(ids, skip_special_tokens=False).encode()).hexdigest())
    assert found == sorted([full, full, (None, 0, empty, empty), (3, 0, empty, empty)], key=str)
    assert token_digests(docs.limit(0)).count() == 0
