"""Byte-level BPE encoding and decoding with a public vocabulary of ranked tokens.

Text is cut by the vocabulary's split pattern.  Within a piece, a trie of the
tokens (bytes mapped to Latin-1 characters) finds the longest one at a
position.  The encoder takes it if it may follow the token before, falls back to
the shorter tokens it starts with, and steps back when none fits; positions found to be dead ends are not tried again, so
the work is linear in the piece.  Two tokens may be neighbours exactly if
merging their joined bytes by rank gives the same two tokens, which is
remembered per pair, as are the ids of words.  The result equals merging by
rank.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single space before other than white space starts a new piece, whatever stands around it.
WORD_START = re.compile(r" (?=\S)")
# Words, pieces and token pairs remembered per Python worker; a full memory starts again.
REMEMBERED = 400_000
NO_IDS = np.empty(0, np.int32)


class UnevenSpaces(Exception):
    """White space after a space: the text cannot be cut at every space."""


class BytePairVocabulary(dict):
    """Encoder and decoder for one file of ranked tokens, one ``base64 rank`` pair a line.

    As a mapping it gives the packed token ids of a word and the space before it.
    """

    def __init__(self, rank_file: bytes, split_pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self.token_table = np.full(max(self.ranks.values(), default=-1) + 1, None, object)
        for token, rank in self.ranks.items():
            self.token_table[rank] = token
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.lengths = {rank: len(token) for token, rank in self.ranks.items()}
        self.split = regex.compile(split_pattern).findall
        self.by_text = {token.decode("latin-1"): rank for token, rank in self.ranks.items()}
        self.longest_token = max(map(len, self.by_text), default=1)
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.by_text.items():
            self.automaton.add_word(token, rank)
        self.shorter = {rank: self.longest(token[:-1]) if len(token) > 1 else -1 for token, rank in self.by_text.items()}
        self.known_pieces: dict[str, list[int]] = {}
        self.known_pairs: dict[tuple[int, int], bool] = {}

    def longest(self, text: str) -> int:
        """The longest token that ``text`` starts with."""
        length = self.automaton.longest_prefix(text)
        while (token := self.by_text.get(text[:length])) is None:
            length -= 1
        return token

    def merge(self, piece: bytes) -> list[int]:
        """Merge the lowest-ranked neighbours first, the definition of BPE; for short inputs."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        unranked = len(self.ranks)
        ranks = [self.ranks.get(a + b, unranked) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < unranked:
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = self.ranks.get(parts[at - 1] + parts[at], unranked)
            if at < len(ranks):
                ranks[at] = self.ranks.get(parts[at] + parts[at + 1], unranked)
        return [self.ranks[part] for part in parts]

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left``; -1 stands for the start of the piece."""
        pair = [right] if left < 0 else [left, right]
        known = self.merge(b"".join(map(self.tokens.__getitem__, pair))) == pair
        if len(self.known_pairs) >= REMEMBERED:
            self.known_pairs.clear()
        self.known_pairs[left, right] = known
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        text, size, lengths, known_pairs, shorter = piece.decode("latin-1"), len(piece), self.lengths, self.known_pairs, self.shorter
        chosen: list[int] = []
        position, before = 0, -1
        token = self.longest(text)
        dead = set()
        while position < size:
            while token >= 0:
                end = position + lengths[token]
                if end not in dead:
                    fits = known_pairs.get((before, token))
                    if fits or fits is None and self.compatible(before, token):
                        break
                token = shorter[token]
            if token >= 0:
                chosen.append(token)
                position, before = end, token
                if end < size:
                    token = self.longest(text[end : end + self.longest_token])
            else:
                dead.add(position)
                last = chosen.pop()
                position -= lengths[last]
                before = chosen[-1] if chosen else -1
                token = shorter[last]
        return chosen

    def encode_part(self, part: str) -> bytes:
        """Token ids of a stretch of text, as packed 32-bit integers."""
        known = self.known_pieces
        if len(known) >= REMEMBERED:
            known.clear()
        ids: list[int] = []
        for piece in self.split(part):
            found = known.get(piece)
            if found is None:
                found = self.encode_piece(piece.encode("utf-8"))
                if len(piece) <= 64:
                    known[piece] = found
            ids += found
        return array("i", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise UnevenSpaces
        ids = self.encode_part(f" {word}")
        if len(word) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; strings of special tokens are ordinary text."""
        first, *words = text.split(" ")
        try:
            packed = b"".join([self.encode_part(first), *map(self.__getitem__, words)])
        except UnevenSpaces:
            first, *words = WORD_START.split(text)
            packed = b"".join([self.encode_part(first), *map(self.__getitem__, words)])
        return np.frombuffer(packed, np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.token_table):
            raise ValueError("an id is outside the vocabulary")
        return b"".join(self.token_table[ids].tolist())


@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes) -> BytePairVocabulary:
    return BytePairVocabulary(rank_file)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, rank_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text: the id column and ``ids``, an array of token ids.

    ``rank_path`` is a local file of the submitting program; its content, of
    fixed size, travels with the job.  A null or empty text has no ids.
    Repeated rows are encoded each; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_read(rank_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [vocabulary.encode(text or "") for text in part.column(1).to_pylist()]
                offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(offsets, np.concatenate(found))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=[id_column, "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(encode, f"`{id_column}` {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, rank_path: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """Decode token ids: the id column, the ids, and their bytes as ``decoded``.

    Null or no ids give no bytes.  An id outside the vocabulary is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(_read(rank_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                decoded = pa.array([vocabulary.decode(ids.values.to_numpy() if ids.is_valid else NO_IDS) for ids in part.column(1)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=[id_column, ids_column, "decoded"])

    kind = encoded.schema[id_column].dataType.simpleString()
    return encoded.select(id_column, ids_column).mapInArrow(decode, f"`{id_column}` {kind}, `{ids_column}` array<int>, decoded binary")


def token_digests(decoded: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and of its decoded bytes."""
    return decoded.select(
        id_column,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
