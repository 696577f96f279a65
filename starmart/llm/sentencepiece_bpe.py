"""Exact SentencePiece byte-pair encoding of whole texts in linear time.

A byte-pair encoder merges neighbouring pieces by priority.  Its result is
the only split of the text in which every two adjacent pieces would also
stay apart if they were merged anew on their own.  The encoder walks the
text with the longest vocabulary piece at each position (found by one
Aho-Corasick pass), keeps a piece only if it is compatible with the one
before, falls back to its next shorter prefix otherwise, and steps back
where none fits; a bitfield remembers positions that led nowhere, so each is left once.
Words of up to 64 characters, nearly all of a text, are instead merged pair by pair,
many words at a time.
"""

from __future__ import annotations

import bisect
import functools
import os
import re
import struct
import sys
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from starmart.llm.common import read_table, whole_text

SPACE = "▁"
# Words whose ids a task remembers, if the texts at hand don't have more, and pairs of pieces it has compared.
# Both are forgotten when the task ends.
REMEMBERED_WORDS = 120_000
REMEMBERED_PAIRS = 1 << 16
# Longest chunks merged many at a time, by length; longer ones are split in linear time.
MERGED_TOGETHER = (8, 16, 32, 64)
# The cost of a pair that makes no piece.
NEVER = np.iinfo(np.int32).max
# Texts whose results a task holds at a time, and characters of texts that are encoded together.
SLICE_ROWS = 256
SLICE_CHARACTERS = 1 << 20
# No piece holds a space after another character, so text may be cut before each space,
# and around line breaks if no piece holds one.
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
CHUNK_OF_LINE = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")
SUPPORTED = ("NORMAL", "UNKNOWN", "CONTROL", "BYTE")


class _Pairs:
    """All pairs of pieces that make a piece, with what they make and its cost: the least is merged first."""

    def __init__(self, score: dict[str, float], ids: dict[str, int]):
        ranks = {value: rank for rank, value in enumerate(sorted(set(score.values()), reverse=True))}
        self.none = max(ids.values()) + 1
        found = sorted(
            (ids[piece[:at]] * (self.none + 1) + ids[piece[at:]], ids[piece], ranks[score[piece]])
            for piece in score for at in range(1, len(piece)) if piece[:at] in ids and piece[at:] in ids
        )
        keys, made, costs = zip(*found, (np.iinfo(np.int64).max, 0, NEVER), strict=True)
        self.keys, self.made, self.costs = np.array(keys, np.int64), np.array(made, np.int32), np.array(costs, np.int32)

    def of(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each pair makes, and its cost."""
        key = left.astype(np.int64) * (self.none + 1) + right
        at = np.searchsorted(self.keys, key)
        return self.made[at], np.where(self.keys[at] == key, self.costs[at], NEVER)

    def merge(self, parts: np.ndarray) -> np.ndarray:
        """Merge each row's best pair, leftmost first, again and again.

        ``parts`` has one word a row, filled up with ``none``, as are the places of merged parts in the result.
        """
        rows, width = parts.shape
        parts = np.pad(parts, ((0, 0), (1, 1)), constant_values=self.none)
        after = np.tile(np.arange(1, width + 3), (rows, 1))
        before = np.tile(np.arange(-1, width + 1), (rows, 1))
        made, costs = np.zeros_like(parts), np.full_like(parts, NEVER)
        made[:, :-1], costs[:, :-1] = self.of(parts[:, :-1], parts[:, 1:])
        row, open_costs = np.arange(rows), costs
        while len(row):
            at = open_costs.argmin(axis=1)
            more = open_costs[np.arange(len(row)), at] != NEVER
            row, at = row[more], at[more]
            gone = after[row, at]
            first, last = before[row, at], after[row, gone]
            whole = parts[row, at] = made[row, at]
            parts[row, gone], costs[row, gone] = self.none, NEVER
            after[row, at], before[row, last] = last, at
            made[row, at], costs[row, at] = self.of(whole, parts[row, last])
            made[row, first], costs[row, first] = self.of(parts[row, first], whole)
            open_costs = costs[row]
        return parts[:, 1:-1]


class PieceEncoder:
    """Encodes texts with the byte-pair model in ``model`` (a serialised model file)."""

    def __init__(self, model: bytes):
        spec = model_format.ModelProto()
        spec.ParseFromString(model)
        kinds = model_format.ModelProto.SentencePiece.Type
        normal = [(i, p) for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL]
        norm = spec.normalizer_spec
        if (
            spec.trainer_spec.model_type != model_format.TrainerSpec.BPE
            or not spec.trainer_spec.byte_fallback
            or spec.trainer_spec.treat_whitespace_as_suffix
            or norm.precompiled_charsmap
            or norm.remove_extra_whitespaces
            or not norm.escape_whitespaces
            or any(kinds.Name(p.type) not in SUPPORTED for p in spec.pieces)
            or any(SPACE in p.piece.lstrip(SPACE) for _, p in normal)
        ):
            raise ValueError("only byte-pair models with byte fallback and no text normalisation are supported")
        self.prefix = SPACE if norm.add_dummy_prefix else ""
        self.score = {p.piece: p.score for _, p in normal}
        self.ids = {p.piece: struct.pack("<I", i) for i, p in normal}
        self.byte_ids = {int(p.piece[3:5], 16): struct.pack("<I", i) for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        special = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.CONTROL}
        self.begin = struct.pack("<I", special[spec.trainer_spec.bos_piece])
        self.end = struct.pack("<I", special[spec.trainer_spec.eos_piece])
        self.compatible = functools.lru_cache(maxsize=REMEMBERED_PAIRS)(self._compatible)
        self.automaton = ahocorasick.Automaton()
        for piece in self.score:
            # Pieces that no sequence of merges produces never occur in a result.
            if len(piece) > 1 and self.merge(piece) == [piece]:
                self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        self.shorter = {piece: self._shorter(piece) for piece in self.automaton.keys()}
        self.pairs = _Pairs(self.score, {p.piece: i for i, p in normal})
        # The piece of each character that is one.
        self.characters = np.full(sys.maxunicode + 1, self.pairs.none, np.int32)
        for i, p in normal:
            if len(p.piece) == 1:
                self.characters[ord(p.piece)] = i
        self.chunk = CHUNK if any("\n" in piece for piece in self.score) else CHUNK_OF_LINE
        self.remembered: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best pair, leftmost first, again and again."""
        parts, score = list(text), self.score
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                value = score.get(parts[i] + parts[i + 1])
                if value is not None and (best is None or value > best):
                    best, at = value, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _compatible(self, left: str, right: str) -> bool:
        return self.merge(left + right) == [left, right]

    def _shorter(self, piece: str) -> str | None:
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self.automaton), None)

    def split(self, chunk: str) -> list[str]:
        """The pieces of a chunk of any length."""
        size, compatible, shorter = len(chunk), self.compatible, self.shorter
        longest = list(chunk)
        for end, (before, piece) in self.automaton.iter(chunk):
            longest[end - before] = piece  # later matches from one start are longer
        longest.append("")
        open_ends = bytearray(b"\x01") * (size + 1)
        pieces: list[str] = []
        at, last, piece = 0, "", longest[0]
        while at < size:
            end = at + len(piece)
            if open_ends[end] and (not last or compatible(last, piece)):
                pieces.append(piece)
                at, last, piece = end, piece, longest[end]
            elif piece in shorter:
                piece = shorter[piece]
            else:
                while piece not in shorter:
                    open_ends[at] = 0
                    piece = pieces.pop()
                    at -= len(piece)
                piece, last = shorter[piece], pieces[-1] if pieces else ""
        return pieces

    def chunk_ids(self, chunk: str) -> bytes:
        """Packed ids of a chunk."""
        known = [self.ids.get(p) or b"".join([self.byte_ids[b] for b in p.encode()]) for p in self.split(chunk)]
        return b"".join(known)

    def _learn(self, chunks: set[str]) -> None:
        """Remember the ids of ``chunks``."""
        by_length = sorted(chunks, key=len)
        start = 0
        for width in MERGED_TOGETHER:
            end = bisect.bisect_right(by_length, width, key=len)
            words, start = by_length[start:end], end
            if not words:
                continue
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            filled = np.arange(width) < lengths[:, None]
            parts = np.full(filled.shape, self.pairs.none, np.int32)
            parts[filled] = self.characters[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
            # Words with a character that is no piece take the other way.
            strange = (filled & (parts == self.pairs.none)).any(axis=1)
            merged = self.pairs.merge(parts)
            left = merged != self.pairs.none
            ids, ends = merged[left].astype("<u4").tobytes(), (4 * left.sum(axis=1).cumsum()).tolist()
            self.remembered.update(zip(words, map(ids.__getitem__, map(slice, [0, *ends], ends))))
            self.remembered.update((words[i], self.chunk_ids(words[i])) for i in np.flatnonzero(strange))
        self.remembered.update((c, self.chunk_ids(c)) for c in by_length[start:])

    def forget(self) -> None:
        """Free what was remembered; the worker process lives on between tasks."""
        self.remembered.clear()
        self.compatible.cache_clear()
        pa.default_memory_pool().release_unused()

    def encode(self, text: str) -> bytes:
        """Ids of the whole text with begin and end ids, packed as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text; the words of all of them are looked up together."""
        chunks = [self.chunk.findall(self.prefix + t.replace(" ", SPACE)) if t else [] for t in texts]
        present = set().union(*chunks)
        new = present - self.remembered.keys()
        if len(self.remembered) + len(new) > REMEMBERED_WORDS:
            self.remembered = {c: self.remembered[c] for c in present - new}
        self._learn(new)
        return [self.begin + b"".join(map(self.remembered.__getitem__, c)) + self.end for c in chunks]


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    """A few texts at a time; a long one alone."""
    held, characters = [], 0
    for text in texts:
        text = text.as_py()
        if held and (len(held) == SLICE_ROWS or characters + len(text) > SLICE_CHARACTERS):
            yield held
            held, characters = [], 0
        held.append(text)
        characters += len(text)
    if held:
        yield held


@functools.lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_texts(df: DataFrame, model_file: str, text: str = "text", decode: bool = True) -> DataFrame:
    """``df`` with ``pieces``: a struct of the text's packed ``ids`` and the text ``decoded`` from them.

    ``decoded`` is null unless ``decode`` is set.
    ``model_file`` is read once by the caller and sent with the tasks, so
    executors need no copy.  A null text counts as empty and gives the begin
    and end ids.  Every row is encoded whole and on its own; rows repeat as
    often as they came, an empty table stays empty, other columns pass through
    and one named ``pieces`` is replaced.
    """
    model = Path(model_file).read_bytes()

    @F.arrow_udf("ids binary, decoded string")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model)
        library = sentencepiece.SentencePieceProcessor(model_proto=model) if decode else None
        for texts in batches:
            for some in _slices(texts):
                ids = encoder.encode_all(some)
                decoded = [library.decode(list(memoryview(i).cast("I"))) if decode else None for i in ids]
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["ids", "decoded"])
        encoder.forget()

    return df.withColumn("pieces", encoded(whole_text(text)))


def encoded_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document its number of ids and digests of the ids and of the decoded text."""
    done = encode_texts(docs.select("doc_id", "text"), model_file)
    return done.select(
        "doc_id",
        F.expr("octet_length(pieces.ids) div 4").alias("n_tokens"),
        F.sha2("pieces.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("pieces.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every whole document encoded with the tokenizer folder's 32k piece model."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoded_digests(read_table(spark, folder, "documents"), model_file)
