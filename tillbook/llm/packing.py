"""Pack tokenised documents into sequences of a fixed number of tokens.

Documents are dealt at random to groups that are packed on their own, so the work
spreads over any number of tasks. Within a group whole sequences are cut off long
documents, and what is left goes, longest first, into the first sequence with room. A
tournament tree over the room of all sequences finds it in logarithmic time. Gaps that
remain are filled by cutting up the emptiest sequences.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_TOKENS = 1 << 22  # tokens packed together; bounds a task's memory
VOCABULARY = "byte_bpe_50k.tiktoken"
ANY_TEXT_VOCABULARY = "byte_bpe_50k.json"  # the same one for the library that takes any text
# How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}

PIECES = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Room:
    """Free tokens of many sequences, with a search for the first that fits a piece.

    A complete binary tree: each inner node holds the larger of its children.
    """

    def __init__(self, sequences: int, capacity: int):
        self.leaves = 1 << max(sequences - 1, 1).bit_length()
        self.most = [capacity] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """Reserve ``size`` tokens in the first sequence that has them; there must be one."""
        node = 1
        while node < self.leaves:
            node *= 2
            if self.most[node] < size:
                node += 1
        found = node - self.leaves
        self.most[node] -= size
        while node > 1:
            node //= 2
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])
        return found


Piece = tuple[int, int, int]  # document number, first token, tokens


def pack(lengths: list[int], capacity: int) -> list[list[Piece]]:
    """Sequences of pieces that hold every token of documents of these lengths once.

    All sequences are full but for a few at the end, whose lengths are powers of two.
    ``capacity`` must be a power of two.
    """
    full = [[(d, s, capacity)] for d, n in enumerate(lengths) for s in range(0, n - capacity + 1, capacity)]
    tails = sorted(((d, n - n % capacity, n % capacity) for d, n in enumerate(lengths) if n % capacity), key=lambda p: -p[2])
    room = Room(len(tails), capacity)
    open_: list[list[Piece]] = []
    for piece in tails:
        at = room.take(piece[2])
        if at == len(open_):
            open_.append([])
        open_[at].append(piece)
    used = [sum(p[2] for p in pieces) for pieces in open_]
    order = sorted(range(len(open_)), key=lambda i: -used[i])
    gaps = [(i, capacity - used[i]) for i in order]
    # Move tokens from the emptiest sequence into the gaps of the fullest ones.
    fill, last = 0, len(order) - 1
    while fill < last:
        i, gap = gaps[fill]
        while gap and fill < last:
            source = open_[order[last]]
            document, start, size = source.pop()
            moved = min(size, gap)
            open_[i].append((document, start + size - moved, moved))
            if moved < size:
                source.append((document, start, size - moved))
            gap -= moved
            if not source:
                last -= 1
        fill += not gap
    kept = [open_[i] for i in order[:last + 1]]
    if kept:
        rest = kept.pop()
        size = sum(p[2] for p in rest)
        while size:
            part = 1 << (size.bit_length() - 1)
            size -= part
            kept.append([])
            while part:
                document, start, length = rest.pop()
                taken = min(length, part)
                kept[-1].append((document, start + length - taken, taken))
                if taken < length:
                    rest.append((document, start, length - taken))
                part -= taken
    return full + kept


def encoder(vocabulary: bytes):
    """The byte-pair encoder of a vocabulary file's content, built once per process."""
    import tiktoken
    from tiktoken.registry import ENCODINGS

    name = "tillbook-" + hashlib.sha256(vocabulary).hexdigest()
    if name not in ENCODINGS:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        ENCODINGS[name] = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)
    return ENCODINGS[name]


def _token_ids(vocabulary: bytes, any_text_vocabulary: bytes):
    """A function from a text to its ids.

    The fast encoder gives up on hundreds of thousands of blanks in a row; such texts go to
    another library, which gives the same ids.
    """
    fast = encoder(vocabulary)
    slow = []

    def ids(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            if not slow:
                from tokenizers import Tokenizer

                slow.append(Tokenizer.from_str(any_text_vocabulary.decode()))
            return np.array(slow[0].encode(text, add_special_tokens=False).ids, dtype=np.uint32)
    return ids


def _packer(vocabulary: bytes, any_text_vocabulary: bytes, capacity: int, end_id: int):
    def packed(ids: list[int | None], tokens: list[np.ndarray], first_sequence: int) -> tuple[int, pa.RecordBatch]:
        sequences = pack([len(t) for t in tokens], capacity)
        rows = []
        for number, pieces in enumerate(sequences, first_sequence):
            offset = 0
            for document, start, length in pieces:
                rows.append((ids[document], start, length, tokens[document][start:start + length].tobytes(), len(tokens[document]), number, offset))
                offset += length
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
        names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return len(sequences), pa.RecordBatch.from_arrays(columns, names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _token_ids(vocabulary, any_text_vocabulary)
        sequence = TaskContext.get().partitionId() << 40
        ids, tokens, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                ids.append(doc_id)
                tokens.append(found)
                held += len(found)
                if held >= GROUP_TOKENS:
                    count, out = packed(ids, tokens, sequence)
                    sequence += count
                    yield out
                    ids, tokens, held = [], [], 0
        if ids:
            yield packed(ids, tokens, sequence)[1]
    return run


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", capacity: int = 2048,
                   end_id: int = 1, tokenizer_dir: str | None = None) -> DataFrame:
    """Cut tokenised texts into pieces and lay these into sequences of at most ``capacity`` tokens.

    A document's tokens are its text's ids in the byte-level vocabulary in
    ``tokenizer_dir`` (by default the folder in TOKENIZER_DIR) and then ``end_id``.
    Returns one row per piece: ``id``, ``start`` and ``length`` within the document,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` within the sequence. Every token lies in exactly one piece, pieces fill a
    sequence without gaps, and sequences shorter than ``capacity`` have a power of two as
    length, so nothing is padded. A null or empty text has only ``end_id``; a text longer
    than a sequence is cut into several, however long it is. Null and
    repeated ids are kept as they are. Other columns are not read; an empty input
    gives an empty result.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    contents = []
    for name in (VOCABULARY, ANY_TEXT_VOCABULARY):
        with open(os.path.join(folder, name), "rb") as file:
            contents.append(file.read())
    # The row's place in its input partition keeps copies of a row apart; a task that runs again sees the same order.
    dealt = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                        F.xxhash64(id_column, F.monotonically_increasing_id()).alias("deal"))
    return (dealt.repartition("deal").sortWithinPartitions("deal", "id").select("id", "text")
            .mapInArrow(_packer(*contents, capacity, end_id), PIECES))
