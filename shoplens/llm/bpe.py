"""Byte-pair encoding as a streaming transducer, and its incremental decoder.

A merge list fixes how far the text behind a token can change that token.
``BytePairs`` computes this bound once.  Long words are then encoded window by
window: tokens that end further than the bound before the window's end are
stable and are emitted, and encoding goes on behind them, so the symbols held
depend on the merge list and not on the text.  Short words come from a cache
bounded in words and in their length.

Which characters are letters or numbers, and their lower case, differs between
Unicode versions.  Text beyond ASCII is therefore lower-cased and split with the
tables of the ``tokenizers`` library, whose ids these must equal.

Vocabulary files are the JSON files of public tokenizers with word-end
suffixes; every task reads its own copy from the broadcast text.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from shoplens.llm.storage import broadcast_value

SLICE_CHARS = 1 << 16
CACHED_WORDS = 1 << 19
#: Longer runs without white space are encoded afresh each time.
CACHED_CHARS = 64
WORD_FILE = "word_bpe_49k.json"

#: Unicode white space.  ``str.split`` also parts at the four characters below.
_BLANK = re.compile("[\t-\r \x85\xa0  -     　]+")
_MORE_BLANKS = re.compile("[\x1c-\x1f]")
#: No word, special token or composed character reaches across the place before an ASCII digit.
_DIGIT = re.compile("[0-9]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class BytePairs:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, text: str):
        file = json.loads(text)
        model = file["model"]
        known = [n["type"] for n in file["normalizer"]["normalizers"]]
        if known != ["NFC", "Replace", "Lowercase"] or model["end_of_word_suffix"] != "</w>" or file["decoder"]:
            raise ValueError("only lower-casing vocabularies with word ends and no decoder are supported")
        self.vocabulary: dict[str, int] = model["vocab"]
        self.pairs = {(self.vocabulary[a], self.vocabulary[b]): (rank, self.vocabulary[a + b])
                      for rank, (a, b) in enumerate(model["merges"])}
        letters = byte_letters()
        self.inner = [self.vocabulary[c] for c in letters]
        self.final = [self.vocabulary[c + "</w>"] for c in letters]
        pattern = file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.ascii_words = re.compile(pattern.replace("[\\p{L}]", "[a-z]").replace("[\\p{N}]", "[0-9]")
                                      .replace("\\p{L}\\p{N}", "a-z0-9"), re.ASCII)
        self.fold = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        size = 1 + max([*self.vocabulary.values(), *self.special.values()])
        self.pieces = [b""] * size
        for token, i in [*self.vocabulary.items(), *self.special.items()]:
            self.pieces[i] = token.encode()
        self.lengths, self.lookahead = self._bounds(model["merges"])
        self.window = self.lookahead + max(self.lengths.values()) + 1024
        self.cache: dict[str, bytes] = {}

    def _bounds(self, merges: list[list[str]]) -> tuple[dict[int, int], int]:
        """Symbols in each token, and how many symbols behind a token can still change it.

        Whether a merge happens depends on a neighbour only if an earlier
        merge could have taken its right part away, or started to.  Following
        such merges in order of rank gives the longest possible chain.
        """
        lengths = dict.fromkeys([*self.inner, *self.final], 1)
        left_part: dict[int, int] = {}
        reach: dict[int, int] = {}
        bound = 0
        for (a, b), (_, joined) in self.pairs.items():
            if a not in lengths or b not in lengths:
                raise ValueError("a merge uses a token before it is made")
            behind, token = 0, b
            while token is not None:
                behind = max(behind, reach.get(token, 0))
                token = left_part.get(token)
            reach[a] = max(reach.get(a, 0), lengths[a] + behind)
            bound = max(bound, reach[a])
            if joined not in lengths:
                lengths[joined] = lengths[a] + lengths[b]
                left_part[joined] = a
        return lengths, bound

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to a whole sequence of symbols, lowest rank first."""
        pairs = self.pairs
        while len(symbols) > 1:
            least, best = None, None
            for pair in zip(symbols, symbols[1:]):
                found = pairs.get(pair)
                if found is not None and (least is None or found < least):
                    least, best = found, pair
            if best is None:
                break
            out, i, end = [], 0, len(symbols) - 1
            while i <= end:
                if i < end and symbols[i] == best[0] and symbols[i + 1] == best[1]:
                    out.append(least[1])
                    i += 2
                else:
                    out.append(symbols[i])
                    i += 1
            symbols = out
        return symbols

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Tokens of one word of any length, each emitted as soon as it is stable."""
        held: list[int] = []
        source = iter(symbols)
        while True:
            for symbol in source:
                held.append(symbol)
                if len(held) == self.window:
                    break
            else:
                yield from self.merge(held)
                return
            done = 0
            for token in self.merge(held):
                end = done + self.lengths[token]
                if end + self.lookahead > len(held):
                    break
                yield token
                done = end
            held = held[done:]

    def words(self, text: str) -> Iterator[str]:
        """Lower-case words of text without white space and special tokens."""
        if text.isascii():
            for found in self.ascii_words.finditer(text.lower()):
                yield found.group()
        else:
            for word, _ in self.splitter.pre_tokenize_str(self.fold.normalize_str(text)):
                yield word

    def encode_chunk(self, chunk: str) -> bytes:
        """Token ids of text without white space, as little-endian 32-bit integers."""
        ids = array("I")
        for part in self.special_pattern.split(chunk) if self.special_pattern else [chunk]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            for word in self.words(part):
                data = word.encode()
                last = self.final[data[-1]]
                if len(data) <= 64:
                    ids.extend(self.merge([*map(self.inner.__getitem__, data[:-1]), last]))
                else:
                    ids.extend(self.stream(chain(map(self.inner.__getitem__, memoryview(data)[:-1]), [last])))
        return np.frombuffer(ids, np.uint32).astype("<u4").tobytes() if ids else b""

    def encode_long(self, chunk: str) -> Iterator[bytes]:
        """Token ids of a long chunk, cut before digits into slices where it has any."""
        at = 0
        while at < len(chunk):
            digit = _DIGIT.search(chunk, at + SLICE_CHARS)
            end = digit.start() if digit else len(chunk)
            yield self.encode_chunk(chunk[at:end])
            at = end

    def encode(self, text: str) -> Iterator[bytes]:
        """Token ids of a whole text, slice by slice."""
        cache, at = self.cache, 0
        while at < len(text):
            blank = _BLANK.search(text, at + SLICE_CHARS)
            end = blank.end() if blank else len(text)
            part = text[at:end]
            at = end
            chunks = _BLANK.split(part) if _MORE_BLANKS.search(part) else part.split()
            new = set(chunks).difference(cache)
            if len(cache) + len(new) > CACHED_WORDS:
                cache.clear()
                new = set(chunks)
            long = {chunk for chunk in new if len(chunk) > CACHED_CHARS}
            for chunk in new - long:
                cache[chunk] = self.encode_chunk(chunk)
            if long:
                for chunk in chunks:
                    yield from self.encode_long(chunk) if chunk in long else [cache[chunk]]
            else:
                yield b"".join(map(cache.__getitem__, chunks))

    def decode(self, ids: bytes) -> Iterator[str]:
        """Text of token ids, slice by slice: token texts parted by blanks."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        numbers = np.frombuffer(ids, "<u4")
        for at in range(0, len(numbers), SLICE_CHARS):
            part = b" ".join(map(self.pieces.__getitem__, numbers[at:at + SLICE_CHARS].tolist()))
            yield state.decode(b" " + part if at else part)
        yield state.decode(b"", True)


@lru_cache(maxsize=2)
def _model(text: str) -> BytePairs:
    return BytePairs(text)


def _vocabulary(spark: SparkSession, folder: str | None, file: str) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as source:
        return broadcast_value(spark, source.read())


def encode_texts(docs: DataFrame, folder: str | None = None, file: str = WORD_FILE) -> DataFrame:
    """Encode every whole text: doc_id and ids, a binary of little-endian unsigned 32-bit token ids.

    ``docs`` needs doc_id and text; null texts count as empty and have no
    ids.  ``folder`` holds the vocabulary file and defaults to TOKENIZER_DIR.
    One row comes back for every row, repeated rows and null ids included.
    """
    shared = _vocabulary(docs.sparkSession, folder, file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pa.array([b"".join(model.encode(t or "")) for t in part.column("text").to_pylist()], pa.binary())],
                    names=["doc_id", "ids"])
        # The Python process lives on for other jobs, which need the memory.
        model.cache.clear()
        pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, folder: str | None = None, file: str = WORD_FILE) -> DataFrame:
    """Decode token ids, as ``encode_texts`` returns them: adds the column text."""
    shared = _vocabulary(encoded.sparkSession, folder, file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = ["".join(model.decode(ids or b"")) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=["doc_id", "ids", "text"])
        pa.default_memory_pool().release_unused()

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def token_digests(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    return decode_ids(encode_texts(docs, folder), folder).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents and decode them again."""
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"))
