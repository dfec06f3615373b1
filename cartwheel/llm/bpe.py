"""Encoding texts to the ids of a word-level BPE tokenizer, and back.

The corpus' frequent words are encoded once and compiled into a minimal acyclic transducer. Tasks
map it into memory and look words up there; a word it lacks is merged exactly by the tokenizer's
own rules. The tokenizer must lower-case, treat white space only as a separator and mark word
ends, so that a text's ids are those of its words in turn; `word_tokenizer` checks this.

A null text is encoded like an empty one: no ids, and an empty decoded text. Strings of special
tokens in a text become those tokens, as the tokenizer does by itself.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm.automaton import Lexicon, compile_lexicon
from cartwheel.llm.tables import documents

TOKENIZER_FILE = "word_bpe_49k.json"
# White space that Latin-1 texts can hold, as the tokenizer's normaliser sees it.
_TO_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r\x85\xa0", b" " * 7)
# How the tokenizer cuts a lower-case Latin-1 word: contractions, letters, single numerals, signs.
_LETTERS, _NUMERALS = "a-zA-Zªµº\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff", "0-9²³¹¼½¾"
_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMERALS}]|[^{_LETTERS}{_NUMERALS}]+")
# Words remembered per task, and the longest that is.
_REMEMBERED, _LONGEST = 150_000, 100
# Texts handled at once in a task; bounds its memory.
_AT_ONCE = 300


def word_tokenizer(path: str) -> str:
    """The tokenizer's definition, without truncation and padding, for sending to tasks."""
    with open(path, encoding="utf-8") as file:
        definition = json.load(file)
    separates = any(
        part.get("pattern") == {"Regex": "\\s+"} and part.get("content") == " "
        for part in (definition.get("normalizer") or {}).get("normalizers", [])
    )
    if definition["model"]["type"] != "BPE" or not definition["model"].get("end_of_word_suffix") or not separates:
        raise ValueError(f"{path} is not a BPE tokenizer of separate words")
    return json.dumps(definition | {"truncation": None, "padding": None})


class WordSplitter:
    """Cuts a text into special tokens and normalised words."""

    def __init__(self, definition: str):
        self._definition = definition
        self.special = {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def words(self, text: str) -> list[str]:
        """Words of a text without special tokens; some may be empty."""
        try:
            # All Latin-1 characters are in composed form, and lower-case one by one.
            return text.lower().encode("latin-1").translate(_TO_SPACE).decode("latin-1").split(" ")
        except UnicodeEncodeError:
            return self._normalizer.normalize_str(text).split(" ")

    @cached_property
    def _normalizer(self):
        return Tokenizer.from_str(json.dumps(json.loads(self._definition) | {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": []})).normalizer

    def pieces(self, text: str) -> Iterator[tuple[bool, str]]:
        """Parts between special tokens, and those tokens (True)."""
        if self._special is None or "<" not in text:
            yield False, text
            return
        for k, part in enumerate(self._special.split(text)):
            yield k % 2 == 1, part


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, _AT_ONCE) for at in range(0, len(batch), _AT_ONCE))


def word_counts(docs: DataFrame, definition: str) -> DataFrame:
    """How often each normalised word occurs: word, count. The empty word counts all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, counts = WordSplitter(definition), Counter()

        def flush() -> pa.RecordBatch:
            counts[""] = sum(counts.values()) - counts[""]
            out = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "count"])
            counts.clear()
            return out

        for batch in batches:
            for some in _parts(batch):
                for text in some.column(0).to_pylist():
                    for special, part in splitter.pieces(text or ""):
                        if not special:
                            counts.update(splitter.words(part))
                if len(counts) > 2 * _REMEMBERED:
                    yield flush()
        yield flush()

    return docs.select("text").mapInArrow(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def frequent_word_lexicon(docs: DataFrame, definition: str, most: int = 200_000) -> bytes:
    """Compile the words that make up at least one in `most` of the corpus' words, with their
    ids. There can't be more than `most` such words, and only they reach the driver; all others
    are still encoded exactly."""
    counts = word_counts(docs, definition)
    # The count of all words is the largest; both sides read one shuffle.
    total = counts.agg(F.max("count").alias("words"))
    frequent = counts.crossJoin(F.broadcast(total)).where(F.col("count") * most >= F.col("words"))
    # Tests of the word itself would be pushed below the shuffle, which then couldn't be shared.
    top = [r["word"] for r in frequent.select("word").collect() if 0 < len(r["word"]) <= _LONGEST]
    ids = WordMerger(definition).merge(top)
    return compile_lexicon((w.encode(), np.frombuffer(i, np.int32)) for w, i in zip(top, ids))


class WordMerger:
    """Merges normalised words exactly, many at once.

    All words' symbols lie in one array. Each round looks up the rank of every neighbouring pair
    and merges, in every word, the pairs of that word's lowest rank, until none is left."""

    def __init__(self, definition: str):
        definition = json.loads(definition)
        model = definition["model"]
        self._plain = Tokenizer.from_str(json.dumps(definition | {"normalizer": None, "added_tokens": []}))
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order
        self._merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        # Ids of single bytes, and of those that end a word.
        shown = _byte_characters()
        self._inner = np.array([vocabulary[c] for c in shown], np.int64)
        self._last = np.array([vocabulary[c + end] for c in shown], np.int64)

    def merge(self, words: list[str]) -> list[bytes]:
        """Each word's ids, as 32-bit integers in a row."""
        out: list[bytes] = [b""] * len(words)
        pieces, owners = [], []
        for k, word in enumerate(words):
            if word.isascii() and word.isalpha():
                pieces.append(word)
                owners.append(k)
            elif word.isprintable() and max(word) < "\u0100":
                found = _PIECES.findall(word)
                pieces += found
                owners += [k] * len(found)
            else:  # which signs are letters depends on the tokenizer's own tables
                out[k] = np.array(self._plain.encode(word, add_special_tokens=False).ids, np.int32).tobytes()
        if pieces:
            ids, counts = self._merge_pieces([p.encode() for p in pieces])
            flat = ids.astype(np.int32).tobytes()
            per_word = np.bincount(np.array(owners), weights=counts, minlength=len(words)).astype(np.int64)
            ends = (np.cumsum(per_word) * 4).tolist()
            for k, (start, end) in enumerate(zip([0, *ends], ends)):
                if end > start:
                    out[k] = flat[start:end]
        return out

    def _merge_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(pieces), np.uint8)
        lengths = np.array([len(p) for p in pieces])
        piece = np.repeat(np.arange(len(pieces)), lengths)
        symbols = self._inner[data]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self._last[data[ends]]
        done_symbols, done_pieces = [], []
        none = len(self._merged)
        while len(symbols):
            pairs = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self._keys, pairs), none - 1)
            known = (self._keys[at] == pairs) & (piece[1:] == piece[:-1])
            ranks = np.append(np.where(known, self._ranks[at], none), none)
            first = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            sizes = np.diff(np.append(first, len(piece)))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), sizes)
            open_ = lowest < none
            done_symbols.append(symbols[~open_])
            done_pieces.append(piece[~open_])
            chosen = (ranks == lowest) & open_
            # Of a run of overlapping pairs, as in "aaaa", every other one merges.
            place = np.arange(len(chosen))
            run_start = np.maximum.accumulate(np.where(chosen & ~np.append(False, chosen[:-1]), place, 0))
            chosen &= (place - run_start) % 2 == 0
            symbols = np.where(chosen, self._merged[np.minimum(ranks, none - 1)], symbols)
            keep = open_ & ~np.append(False, chosen[:-1])
            symbols, piece = symbols[keep], piece[keep]
        piece = np.concatenate(done_pieces)
        order = np.argsort(piece, kind="stable")
        return np.concatenate(done_symbols)[order], np.bincount(piece, minlength=len(pieces))


def _byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself where it is
    printable, else the next one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Encoder:
    """Encodes texts in one task."""

    def __init__(self, definition: str, compiled: bytes):
        self._splitter, self._lexicon, self._merge = WordSplitter(definition), Lexicon(compiled), WordMerger(definition)
        self._known: dict[str, bytes] = {"": b""}

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self._known]
        numbers = self._lexicon.find([w.encode() for w in new]).tolist()
        self._known.update((w, self._lexicon.ids_of(n)) for w, n in zip(new, numbers) if n >= 0)
        missing = [w for w, n in zip(new, numbers) if n < 0]
        self._known.update(zip(missing, self._merge.merge(missing)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as 32-bit integers in a row."""
        parts = [
            [(special, part if special else self._splitter.words(part)) for special, part in self._splitter.pieces(text or "")]
            for text in texts
        ]
        if len(self._known) > _REMEMBERED:
            self._known = {"": b""}
        self._learn(set(chain.from_iterable(words for text in parts for special, words in text if not special)))
        id_of, known = self._splitter.special, self._known.__getitem__
        return [
            b"".join(np.int32(id_of[words]).tobytes() if special else b"".join(map(known, words)) for special, words in text)
            for text in parts
        ]


def encode_documents(docs: DataFrame, definition: str, compiled: bytes) -> DataFrame:
    """(doc_id, ids) for every row of `docs` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(compiled)  # bounded by the lexicon's size

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition, shared.value)
        for batch in batches:
            for part in _parts(batch):
                ids = encoder.encode(part.column(1).to_pylist())
                bounds = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(bounds), values)], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """(doc_id, ids, text): the tokens of each row's ids joined by a space, special ones too."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed = json.loads(definition)
        vocabulary = parsed["model"]["vocab"] | {t["content"]: t["id"] for t in parsed["added_tokens"]}
        tokens = [""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            tokens[i] = token
        for batch in batches:
            for part in _parts(batch):
                ids = part.column(1)
                flat, bounds = ids.flatten().to_numpy().tolist(), (ids.offsets.to_numpy() - ids.offsets[0].as_py()).tolist()
                texts = [" ".join(map(tokens.__getitem__, flat[a:b])) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0), ids, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def tokenizer_path(path: str | None = None) -> str:
    """The tokenizer file given, or the one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again: doc_id, n_tokens, and SHA-256 of the ids as
    text and of the decoded text, to compare tokenised corpora without shipping them."""
    definition, docs = word_tokenizer(tokenizer_path()), documents(spark, sf_dir)
    encoded = encode_documents(docs, definition, frequent_word_lexicon(docs, definition))
    return decode_documents(encoded, definition).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
