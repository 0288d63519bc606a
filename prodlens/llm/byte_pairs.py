"""Byte-level BPE encoding and decoding of whole documents.

The encoder does not replay merges.  An Aho-Corasick automaton finds every vocabulary
token in a word; the longest is tried first at each position and kept if the pair
table says that merging would leave the boundary to the token before it alone.  Only
one split of a word has no boundary that merging would cross, so the first one found
is what the merges give.  An end from which no split goes on is never tried again,
which keeps the work linear in the word's length.

Decoding looks up each token's bytes through a table of offsets, for many documents
at once.  Token ids are stored as packed little-endian 32-bit integers, the form in
which training jobs read them.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from prodlens.llm.text_arrays import process_memo

#: The split into words that byte-level BPE vocabularies of this family are made for.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Above these characters Unicode versions may disagree on what a letter is.
SETTLED = "ɐ"
#: Entries that each of a worker's caches may hold.
CACHE_SIZE = 400_000


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes in order for
    the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PairTable:
    """Tells whether two neighbouring tokens stay apart while a word is merged."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        self.rank = {(a, b): r for r, (a, b, _) in enumerate(merges)}
        self.made = {}
        for r, (a, b, whole) in enumerate(merges):
            self.made.setdefault(whole, (r, a, b))
        self.known: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one edge as ``token`` grows, and when each is absorbed."""
        edge, until = [], math.inf
        while True:
            edge.append((token, until))
            if token not in self.made:
                return edge
            until, *halves = self.made[token]
            token = halves[side]

    def apart(self, left: int, right: int) -> bool:
        pair = left, right
        known = self.known.get(pair)
        if known is None:
            if len(self.known) >= CACHE_SIZE:
                self.known.clear()
            # A merge across the boundary comes first if its rank precedes those that absorb
            # both edges; of equal merges the leftmost comes first.
            known = self.known[pair] = not any(
                (rank := self.rank.get((a, b))) is not None and rank < until_a and rank <= until_b
                for a, until_a in self._edge(left, 1)
                for b, until_b in self._edge(right, 0)
            )
        return known


class Codec:
    """Encoder and decoder for one vocabulary file (its text, so that it can travel)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, words = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or words["type"] != "ByteLevel" or words["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        letters = byte_letters()
        vocab = model["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        if set(letters) - set(vocab):
            raise ValueError("the vocabulary lacks single bytes")
        self.pairs = PairTable([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges])
        self.tokens = ahocorasick.Automaton()
        size = 1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])])
        spelled = [b""] * size
        for token, i in vocab.items():
            spelled[i] = bytes(letters[c] for c in token)
            self.tokens.add_word(spelled[i].decode("latin-1"), i)
        self.tokens.make_automaton()
        self.added = {}
        for token in spec["added_tokens"]:
            if token["lstrip"] or token["rstrip"] or token["single_word"]:
                raise ValueError(f"added token {token['content']!r} strips or needs a whole word")
            self.added[token["content"]] = np.array([token["id"]], "<u4").tobytes()
            spelled[token["id"]] = token["content"].encode()
        longest_first = sorted(self.added, key=len, reverse=True)
        self.split_added = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})") if self.added else None
        self.offsets = np.concatenate([[0], np.cumsum([len(s) for s in spelled])])
        self.letters = np.frombuffer(b"".join(spelled), np.uint8)
        self.sizes = [len(s) for s in spelled]
        self.reach = max(self.sizes)
        self.prefix: dict[int, int] = {}
        self.words = regex.compile(WORDS)
        self.splitter = Tokenizer.from_str(vocabulary).pre_tokenizer
        self.stretch = regex.compile(r"(?<=\S) (?=\S)")
        self.of_word = _Cache(self._encode_word)
        self.of_stretch = _Cache(self._encode_stretch)

    def _encode_word(self, word: str) -> bytes:
        """Ids of one word, given as its UTF-8 bytes in Latin-1 characters."""
        ids = [token for _, token in self.tokens.iter_long(word)]
        apart, known = self.pairs.apart, self.pairs.known
        for pair in zip(ids, ids[1:]):
            if not (known[pair] if pair in known else apart(*pair)):
                return np.array(self._backtrack(word), "<u4").tobytes()
        return np.array(ids, "<u4").tobytes()

    def _backtrack(self, word: str) -> list[int]:
        sizes, apart = self.sizes, self.pairs.apart
        open_end = bytearray(b"\1") * (len(word) + 1)
        ids, at, token = [], 0, self._longest(word, 0)
        while at < len(word):
            while token >= 0 and not (open_end[at + sizes[token]] and (not ids or apart(ids[-1], token))):
                token = self._shorter(token)
            if token >= 0:
                ids.append(token)
                at += sizes[token]
                token = self._longest(word, at) if at < len(word) else -1
            else:
                open_end[at] = 0
                last = ids.pop()
                at -= sizes[last]
                token = self._shorter(last)
        return ids

    def _longest(self, word: str, at: int) -> int:
        """The longest token that begins at a position; every byte is a token."""
        return next(self.tokens.iter_long(word[at : at + self.reach]))[1]

    def _shorter(self, token: int) -> int:
        """The longest token that a token begins with, itself aside; -1 if there is none."""
        if (found := self.prefix.get(token)) is None:
            start, stop = self.offsets[token], self.offsets[token + 1]
            spelled = self.letters[start:stop].tobytes().decode("latin-1")
            heads = (self.tokens.get(spelled[:n], -1) for n in range(len(spelled) - 1, 0, -1))
            found = self.prefix[token] = next((t for t in heads if t >= 0), -1)
        return found

    def _encode_stretch(self, text: str) -> bytes | None:
        """Ids of what follows a blank, up to the next; None if white space is at its edge.

        A blank between two characters that are not white space always begins a word, so
        the stretches between such blanks can be encoded, and remembered, on their own.
        """
        if not text or text[0].isspace() or text[-1].isspace():
            return None
        return self._encode_words(" " + text)

    def _encode_words(self, text: str) -> bytes:
        if max(text, default="") < SETTLED:
            return b"".join([self.of_word[w.encode().decode("latin-1")] for w in self.words.findall(text)])
        pieces = (text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text))
        return b"".join([self.of_word[w.encode().decode("latin-1")] for w in pieces])

    def _encode_plain(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if first and not first[-1].isspace():
            found = [self.of_stretch[s] for s in rest]
            if None not in found:
                return self._encode_words(first) + b"".join(found)
        first, *rest = self.stretch.split(text)
        return self._encode_words(first) + b"".join([self.of_stretch[s] or self._encode_words(" " + s) for s in rest])

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text; added tokens spelled out in it become their ids."""
        if self.split_added and any(token in text for token in self.added):
            return b"".join([self.added.get(part) or self._encode_plain(part) for part in self.split_added.split(text)])
        return self._encode_plain(text)

    def decode(self, packed: list[bytes]) -> list[str]:
        """Texts of packed ids; bytes that are no UTF-8 become replacement characters."""
        ids = np.frombuffer(b"".join(packed), "<u4").astype(np.int64)
        sizes = self.offsets[ids + 1] - self.offsets[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        place = np.arange(ends[-1]) + np.repeat(self.offsets[ids] - ends[:-1], sizes)
        spelled = self.letters[place].tobytes()
        edges = ends[np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed], dtype=np.int64)])].tolist()
        return [spelled[a:b].decode("utf-8", "replace") for a, b in zip(edges, edges[1:])]


def codec_for(vocabulary: str) -> Codec:
    """This process's codec for a vocabulary, with what it has learnt of common words."""
    codecs = process_memo()
    key = hashlib.sha256(vocabulary.encode()).digest()
    if key not in codecs:
        codecs[key] = Codec(vocabulary)
    return codecs[key]


class _Cache(dict):
    """Remembers results up to a number of entries, then starts afresh."""

    def __init__(self, compute: Callable[[str], bytes | None]):
        self.compute = compute

    def __missing__(self, key: str) -> bytes | None:
        value = self.compute(key)
        if len(key) < 64:
            if len(self) >= CACHE_SIZE:
                self.clear()
            self[key] = value
        return value


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text", tokens_col: str = "tokens") -> DataFrame:
    """Add the packed token ids of each whole text; a NULL text encodes like an empty one.

    ``vocabulary`` is the text of a tokenizer file.  All columns are kept, but a column
    already named like ``tokens_col`` is replaced.
    """
    return _with_column(docs, text_col, tokens_col, "binary", lambda: _encoder(codec_for(vocabulary)))


def decode_tokens(docs: DataFrame, vocabulary: str, tokens_col: str = "tokens", text_col: str = "decoded") -> DataFrame:
    """Add the text of packed token ids; NULL ids give an empty text.

    All columns are kept, but a column already named like ``text_col`` is replaced.
    """
    return _with_column(docs, tokens_col, text_col, "string", lambda: _decoder(codec_for(vocabulary)))


def _encoder(codec: Codec) -> Callable[[pa.Array], pa.Array]:
    return lambda texts: pa.array([codec.encode(t or "") for t in texts.to_pylist()], pa.binary())


def _decoder(codec: Codec) -> Callable[[pa.Array], pa.Array]:
    return lambda tokens: pa.array(codec.decode([t or b"" for t in tokens.to_pylist()]), pa.string())


def _with_column(df: DataFrame, source: str, target: str, kind: str, start: Callable[[], Callable]) -> DataFrame:
    kept = [c for c in df.columns if c != target]
    place = df.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = None
        for batch in batches:
            compute = compute or start()
            values = batch.column(place)
            for first in range(0, len(values), 500):
                part = batch.slice(first, 500)
                columns = [part.column(df_column) for df_column in keep]
                yield pa.RecordBatch.from_arrays([*columns, compute(values.slice(first, 500))], [*kept, target])

    keep = [i for i, c in enumerate(df.columns) if c != target]
    schema = df.select(*[F.col(f"`{c}`") for c in kept]).schema.add(target, kind)
    return df.mapInArrow(run, schema)


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all ``documents``, decode them again, and return digests of both."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = read_vocabulary(os.path.join(folder, "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    tokens = encode_texts(docs, vocabulary).select("doc_id", "tokens")
    return decode_tokens(tokens, vocabulary).select(
        "doc_id",
        (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
