"""Pack tokenised documents into training sequences of a fixed length.

Each document is cut into whole sequences and a rest. The rests are packed by the
sum-of-squares rule: of all fill levels a rest fits on, take the one after
which the squared counts of partly filled sequences add up to least. The counts sit in
an array by fill level. This keeps every level in reach and so leaves few gaps.
Every task packs what it reads; only its last few sequences are closed by cutting.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchframe.llm.common import read

WORD_BYTES = 4
FEW = 200  # texts taken out of a batch at a time; they take far more memory as Python strings
# Byte-level vocabularies write visible Latin-1 bytes as themselves and the others, in order, from U+0100 on.
HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
BYTE_CHARS = {b: chr(256 + k) for k, b in enumerate(HIDDEN)}


class Encoder(dict):
    """Token ids of white-space separated words, as little-endian 32-bit words.

    The tokenizer must lower-case, drop white space and keep letters apart from
    everything else. Runs of letters repeat more than whole words do, so both are
    remembered, though a word that is one such run only once. A full memory stays, as frequent words come early, until so many
    others have been asked for that the texts must have changed.
    """

    PARTS = regex.compile(r"\p{L}+|\P{L}+")
    WHOLE = regex.compile(r"['\p{M}\u0130]|<\|")  # contractions, marks that join a letter, special tokens
    CONTROLS = "\x1c\x1d\x1e\x1f"  # white space to Python alone
    MOST = 600_000

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.parts: dict[str, bytes] = {}
        self.missed = 0

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def part(self, text: str, word: str) -> bytes:
        """Ids of a run of letters, or of none, in ``word``."""
        found = self.parts.get(text) or self.get(text)
        if found is None:
            if text.isalpha() and max(text) < "\u0250" and is_normalized("NFC", text):
                # Latin letters are one run to the tokenizer: lower-cased and spelt in
                # its characters for bytes, they need only its merges.
                spelt = text.lower().encode().decode("latin-1").translate(BYTE_CHARS)
                found = np.array([t.id for t in self.model.tokenize(spelt)], dtype="<u4").tobytes()
            else:
                found = self.ids(text)
            kept_as_word = text == word and len(self) < self.MOST
            if not kept_as_word and len(self.parts) < self.MOST and len(text) < 64:
                self.parts[text] = found
        return found

    def __missing__(self, word: str) -> bytes:
        if self.WHOLE.search(word):
            found = self.ids(word)
        else:
            found = b"".join([self.part(text, word) for text in self.PARTS.findall(word.lower() if word.isascii() else word)])
        self.missed += 1
        if self.missed > 8 * self.MOST:
            self.clear()
            self.parts.clear()
            self.missed = 0
        if len(self) < self.MOST and len(word) < 64:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if any(c in text for c in self.CONTROLS):
            return self.ids(text)
        return b"".join(map(self.__getitem__, text.split()))


@dataclass(slots=True)
class Piece:
    """A run of a document's ids; ``row`` is the document's (id, ids in all)."""

    row: tuple
    start: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // WORD_BYTES

    def cut(self, n: int) -> tuple[Piece, Piece]:
        """The first ``n`` ids and the rest."""
        return replace(self, ids=self.ids[: n * WORD_BYTES]), replace(self, start=self.start + n, ids=self.ids[n * WORD_BYTES :])


class Packer:
    """Sum-of-squares packing into sequences of ``size`` ids.

    Beyond ``most_open`` partly filled sequences, the fullest few are filled up with cuts of the
    emptiest. All others stay in reach, so the rule goes on with nearly the same choice.
    """

    def __init__(self, size: int, most_open: int = 8192):
        self.size, self.most_open = size, most_open
        self.open: list[list[list[Piece]]] = [[] for _ in range(size)]
        self.counts = np.zeros(size + 1, dtype=np.int64)  # partly filled sequences by fill level
        self.closed: list[list[Piece]] = []

    def add(self, piece: Piece) -> None:
        """Place a piece of at most ``size`` ids; whole sequences go to ``closed``."""
        n = len(piece)
        if n == self.size:
            self.closed.append([piece])
            return
        # Moving a sequence from level h to h + n changes the sum of squares by
        # 2 (counts[h + n] - counts[h] + 1); opening or filling one changes only one level.
        before, after = self.counts[: self.size - n + 1], self.counts[n:]
        change = 2 * (after - before) + 2
        change[0] = 2 * after[0] + 1
        change[-1] = 1 - 2 * before[-1]
        free = before > 0
        free[0] = True
        level = int(np.argmin(np.where(free, change, np.iinfo(np.int64).max)))
        held = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        held.append(piece)
        if level + n == self.size:
            self.closed.append(held)
        else:
            self.open[level + n].append(held)
            self.counts[level + n] += 1
            if self.counts.sum() > self.most_open:
                self.settle(self.most_open // 64 + 1)

    def settle(self, most: int | None = None) -> None:
        """Fill the fullest open sequences, all or ``most`` of them, with cuts of the emptiest."""
        rows = [held for level in reversed(self.open) for held in level]
        self.open = [[] for _ in range(self.size)]
        self.counts[:] = 0
        k = 0
        while k < len(rows) and (most is None or k < most):
            held, k = rows[k], k + 1
            space = self.size - sum(map(len, held))
            while space and len(rows) > k:
                piece = rows[-1].pop()
                first, rest = piece.cut(min(space, len(piece)))
                held.append(first)
                space -= len(first)
                if len(rest):
                    rows[-1].append(rest)
                elif not rows[-1]:
                    rows.pop()
            if space:
                self.open[self.size - space].append(held)
                self.counts[self.size - space] += 1
            else:
                self.closed.append(held)
        for held in rows[k:]:
            filled = sum(map(len, held))
            self.open[filled].append(held)
            self.counts[filled] += 1

    def finish(self) -> None:
        """Close everything: the last open sequence is cut at powers of two, which need no padding."""
        self.settle()
        for held in [held for level in self.open for held in level]:
            left = sum(map(len, held))
            while left:
                space = 1 << (left.bit_length() - 1)
                left -= space
                row = []
                while space:
                    piece = held.pop(0)
                    first, rest = piece.cut(min(space, len(piece)))
                    row.append(first)
                    space -= len(first)
                    if len(rest):
                        held.insert(0, rest)
                self.closed.append(row)
        self.open, self.counts[:] = [[] for _ in range(self.size)], 0


ENCODERS: dict[int, Encoder] = {}


def encoder(tokenizer_json: Broadcast) -> Encoder:
    """This worker's encoder; it outlives a task, and with it the words it remembers."""
    key = hash(tokenizer_json.value)
    if key not in ENCODERS:
        ENCODERS.clear()
        ENCODERS[key] = Encoder(tokenizer_json.value)
    return ENCODERS[key]


PIECES = "doc_id string, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


def pack(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document, as placed in sequences of at most ``size`` tokens.

    A document is its text's ids and then ``end_id``, so null and empty texts are
    packed as that one id. ``start`` counts the ids before the piece, ``offset``
    its place in the sequence ``sequence_id``. Only the last sequences of a task
    are shorter than ``size``, and their lengths are powers of two. ``with_ids``
    adds the ids themselves. Repeated rows are packed as often as they come; other columns are left out.

    Memory per task: the open sequences, of which there are 8,192 at most.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary, whatever the corpus
    end = np.array([end_id], dtype="<u4").tobytes()

    schema = PIECES + ", ids array<int>" * with_ids
    names = [field.split()[0] for field in schema.split(", ")]

    def rows(closed: list[list[Piece]], numbers: Iterator[int]) -> pa.RecordBatch:
        out, ids = [], []
        for held in closed:
            number, at = next(numbers), 0
            for piece in held:
                out.append((piece.row[0], piece.start, len(piece), zlib.crc32(piece.ids), piece.row[1], number, at))
                ids.append(piece.ids)
                at += len(piece)
        doc_ids, *numeric = zip(*out)
        columns = [pa.array(doc_ids, pa.string()), *[pa.array(column, pa.int64()) for column in numeric]]
        if with_ids:
            ends = np.cumsum([0, *map(len, ids)]) // WORD_BYTES
            columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))))
        return pa.RecordBatch.from_arrays(columns, names)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier work has left in this process
        known, packer = encoder(tokenizer), Packer(size)
        numbers = count(TaskContext.get().partitionId() << 40)
        for batch in batches:
            for first in range(0, batch.num_rows, FEW):
                for doc_id, text in zip(*[column.to_pylist() for column in batch.slice(first, FEW).columns]):
                    ids = known.encode(text or "") + end
                    piece = Piece((doc_id, len(ids) // WORD_BYTES), 0, ids)
                    while len(piece) > size:
                        whole, piece = piece.cut(size)
                        packer.add(whole)
                    packer.add(piece)
                    if len(packer.closed) >= 1000:
                        yield rows(packer.closed, numbers)
                        packer.closed = []
            del batch  # before the next one is read
        packer.finish()
        if packer.closed:
            yield rows(packer.closed, numbers)

    # Ids travel as text, whatever their type.
    packed_rows = docs.select(F.col("doc_id").cast("string"), "text").mapInArrow(packed, schema)
    return packed_rows.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def default_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of 2,048 tokens."""
    return pack(read(spark, root, "documents"), default_tokenizer(), with_ids=False)
