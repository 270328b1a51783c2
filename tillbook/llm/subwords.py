"""Subword ids of texts in a SentencePiece vocabulary, and texts back from ids.

Texts are cut where no piece of the vocabulary can span, mostly before spaces, and every
distinct word of a batch is merged once. All words merge together, in flat arrays: each
round finds the best pair of every word, merges it wherever it stands in the word, and
closes the gaps, until no word has a pair left that is a piece.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.words import slices, text_bytes

MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # how pieces write a space
SLICE = 4 << 20  # bytes of text encoded together
LONG = 4096  # symbols; longer words are merged pair by pair, as every round passes over all of a word
NONE = np.iinfo(np.int32).max
NORMAL, BYTE = 1, 6  # types of pieces in the model file


class Vocabulary:
    """Pieces, their merge order and their texts, read from a model file's content."""

    def __init__(self, content: bytes):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto.FromString(content)
        rules, trainer = model.normalizer_spec, model.trainer_spec
        known = {BYTE, NORMAL, 2, 3}  # 2 and 3 are the unknown piece and control pieces
        if (trainer.model_type != 2 or not trainer.byte_fallback or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not rules.add_dummy_prefix or {p.type for p in model.pieces} - known):
            raise ValueError("only byte-pair models with byte fallback that keep texts as they are can be used")
        self.bytes = np.zeros(256, dtype=np.int32)  # piece of each byte
        texts, normal = [], {}
        for i, piece in enumerate(model.pieces):
            if piece.type == BYTE:
                value = int(piece.piece[3:5], 16)
                self.bytes[value] = i
                texts.append(bytes([value]))
            elif piece.type == NORMAL:
                normal[piece.piece.replace(SPACE, " ")] = i
                texts.append(piece.piece.replace(SPACE, " ").encode())
            else:
                texts.append(b"")
        self.texts = pa.array(texts, pa.large_binary())
        self.pieces = len(texts)
        # A character that only occurs inside longer pieces is a symbol as well, but no piece.
        symbols = dict(normal)
        for char in sorted({c for piece in normal for c in piece} - set(normal)):
            symbols[char] = len(texts) + len(symbols) - len(normal)
        self.width = len(texts) + len(symbols) - len(normal)
        chars = sorted((ord(symbol), i) for symbol, i in symbols.items() if len(symbol) == 1)
        self.chars, self.char_symbols = (np.array(c, dtype=np.int64) for c in zip(*chars, strict=True))
        order = {score: n for n, score in enumerate(sorted({model.pieces[i].score for i in normal.values()}, reverse=True))}
        pairs = sorted((symbols[piece[:cut]] * self.width + symbols[piece[cut:]], i, order[model.pieces[i].score])
                       for piece, i in normal.items() for cut in range(1, len(piece))
                       if piece[:cut] in symbols and piece[cut:] in symbols)
        self.pairs, self.merged, self.ranks = (np.array(c, dtype=np.int64) for c in zip(*pairs, strict=True))
        self.neighbours = np.unique([ord(a) << 21 | ord(b) for piece in normal for a, b in zip(piece, piece[1:], strict=False)])
        self.words_end_at_spaces = not any(" " in piece.lstrip(" ") for piece in normal)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (NONE if it is no piece) and piece of each pair of symbols."""
        key = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at], NONE), self.merged[at]

    def merge_in_order(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge one word pair by pair, the best first and of equals the leftmost; places and symbols left."""
        symbols = symbols.tolist()
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        table: dict[tuple[int, int], tuple[int, int]] = {}

        def pair(i: int) -> tuple[int, int, int, int] | None:
            both = (symbols[i], symbols[after[i]])
            if both not in table:
                rank, piece = self.look_up(np.array([both[0]]), np.array([both[1]]))
                table[both] = int(rank[0]), int(piece[0])
            return (table[both][0], i, *both) if table[both][0] != NONE else None

        heap = [p for i in range(len(symbols) - 1) if (p := pair(i))]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j == len(symbols) or symbols[j] != right:
                continue
            symbols[i], symbols[j] = table[left, right][1], None
            after[i] = after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
                if p := pair(i):
                    heapq.heappush(heap, p)
            if before[i] >= 0 and (p := pair(before[i])):
                heapq.heappush(heap, p)
        places = [i for i, s in enumerate(symbols) if s is not None]
        return np.array(places), np.array([symbols[i] for i in places], dtype=np.int32)

    def merge(self, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words; ``first`` holds where each begins. Returns places and symbols left."""
        if not len(symbols):
            return np.empty(0, dtype=np.int64), symbols
        place = np.arange(len(symbols))
        last = np.zeros(len(symbols), dtype=bool)
        last[np.append(first[1:], len(symbols)) - 1] = True
        rank, piece = self.look_up(symbols, np.append(symbols[1:], 0))
        rank[last] = NONE
        done = []

        def finish(words: np.ndarray) -> None:
            for a, b in zip(first[words].tolist(), ends[words].tolist(), strict=True):
                places, left = self.merge_in_order(symbols[a:b])
                done.append((place[a + places], left))

        ends = np.append(first[1:], len(symbols))
        alone = ends - first > LONG
        finish(np.flatnonzero(alone))
        while len(symbols):
            sizes = np.diff(np.append(first, len(symbols)))
            best = np.minimum.reduceat(rank, first)
            open_ = (best != NONE) & ~alone
            if not open_.all():
                ready = np.repeat(~open_ & ~alone, sizes)
                done.append((place[ready], symbols[ready]))
                kept = np.repeat(open_, sizes)
                symbols, place, rank, piece = symbols[kept], place[kept], rank[kept], piece[kept]
                sizes, best = sizes[open_], best[open_]
                first = np.cumsum(sizes) - sizes
                if not len(symbols):
                    break
            word = np.repeat(np.arange(len(sizes)), sizes)
            at = np.flatnonzero(rank == best[word])
            # Of pairs that overlap, every second one merges, from the left.
            chain = np.maximum.accumulate(np.where(np.append(True, at[1:] != at[:-1] + 1), np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - chain) % 2 == 0]
            # A merge may make a pair that comes before the word's next merge; such words go pair by pair.
            early = np.flatnonzero(word[at[:-1]] == word[at[1:]])
            alone = np.zeros(len(sizes), dtype=bool)
            if len(early):
                i = at[early]
                new = piece[i]
                after, _ = self.look_up(new, symbols[i + 2])
                left = np.where((early > 0) & (at[early - 1] == i - 2), piece[i - 2], symbols[i - 1])
                ahead, _ = self.look_up(left, new)
                ahead[i == first[word[i]]] = NONE
                alone[word[i[np.minimum(after, ahead) <= best[word[i]]]]] = True
                if alone.any():
                    ends = np.append(first[1:], len(symbols))
                    finish(np.flatnonzero(alone))
                    at = at[~alone[word[at]]]
            symbols[at] = piece[at]
            kept = np.ones(len(symbols), dtype=bool)
            kept[at + 1] = False
            last = np.append(word[1:] != word[:-1], True)
            last[at] = last[at + 1]
            at = (np.cumsum(kept) - 1)[at]
            symbols, place, rank, piece, word, last = symbols[kept], place[kept], rank[kept], piece[kept], word[kept], last[kept]
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            changed = np.union1d(at, np.maximum(at - 1, 0))
            following = symbols[np.minimum(changed + 1, len(symbols) - 1)]
            rank[changed], piece[changed] = self.look_up(symbols[changed], following)
            rank[changed[last[changed]]] = NONE
        places, left = (np.concatenate(c) for c in zip(*done, strict=True))
        order = np.argsort(places)
        return places[order], left[order]

    def encode_words(self, words: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Ids of each word; the words are texts whose pieces never reach into another one."""
        data, offsets = text_bytes(words)
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        begins = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
        cut = np.zeros(len(chars) + 1, dtype=bool)
        cut[begins] = True
        beside = chars[:-1] << 21 | chars[1:]
        near = np.minimum(np.searchsorted(self.neighbours, beside), len(self.neighbours) - 1)
        cut[1:-1] |= self.neighbours[near] != beside
        known = np.minimum(np.searchsorted(self.chars, chars), len(self.chars) - 1)
        symbols = np.where(self.chars[known] == chars, self.char_symbols[known], -1).astype(np.int32)
        places, ids = self.merge(symbols, np.flatnonzero(cut[:-1]))
        # Characters that are no piece are written as their bytes.
        other = (ids < 0) | (ids >= self.pieces)
        spelled = np.frombuffer("".join(map(chr, chars[places[other]].tolist())).encode(), dtype=np.uint8)
        counts = np.ones(len(ids), dtype=np.int64)
        code = chars[places[other]]
        counts[other] = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        written = np.repeat(ids, counts)
        written[np.repeat(other, counts)] = self.bytes[spelled]
        ends = np.append(0, np.cumsum(counts))
        return pa.LargeListArray.from_arrays(pa.array(ends[np.searchsorted(places, begins)]), pa.array(written, pa.int32()))

    def encode(self, texts: pa.LargeStringArray) -> pa.ListArray:
        """Ids of each text; an empty text has none."""
        spaced = pc.replace_substring(texts, SPACE, " ")
        blank, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        spaced = pc.if_else(pc.equal(spaced, none), none, pc.binary_join_element_wise(blank, spaced, none))
        data, offsets = text_bytes(spaced)
        starts = np.zeros(len(data) + 1, dtype=bool)
        if self.words_end_at_spaces:
            space = data == 32
            starts[:-1] = space & np.append(True, ~space[:-1])
        starts[offsets] = True
        starts = np.flatnonzero(starts[:-1])
        bounds = np.append(starts, len(data)).astype(np.int64)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        words = words.dictionary_encode()
        lists = self.encode_words(words.dictionary)
        found = lists.take(words.indices)
        first = found.offsets.to_numpy()[np.searchsorted(starts, offsets)].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(first), found.flatten())

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The text of each list of ids; a null list gives an empty text."""
        ids = ids.fill_null([]) if ids.null_count else ids
        flat = ids.flatten()
        data, ends = text_bytes(self.texts.take(flat))
        bounds = ends[ids.offsets.to_numpy() - ids.offsets[0].as_py()].tolist()
        data = data.tobytes()
        return pa.array([data[a:b].removeprefix(b" ").decode(errors="replace") for a, b in zip(bounds, bounds[1:], strict=False)], pa.string())


def _encoder(vocabulary: Vocabulary, decoded: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(1), SLICE):
                ids = vocabulary.encode(texts)
                columns = [batch.column(0).slice(start, len(texts)), ids, *([vocabulary.decode(ids)] if decoded else [])]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "ids", "text"][:len(columns)])
    return encode


def _decoder(vocabulary: Vocabulary):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, vocabulary.decode(batch.column(1))], names=["id", "ids", "text"])
    return decode


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """The vocabulary in a folder, by default the one in TOKENIZER_DIR; tasks get it ready to use."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return Vocabulary(file.read())


def encode_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer_dir: str | None = None,
                 decoded: bool = False) -> DataFrame:
    """The subword ids of every text, without begin and end ids: ``id`` and ``ids``, one row per input row.

    With ``decoded`` also ``text``, read back from the ids as ``decode_ids`` does. The vocabulary is the model file in ``tokenizer_dir`` (by default the folder in
    TOKENIZER_DIR). A null or empty text has no ids. Texts of any length are encoded
    whole; characters that the vocabulary lacks become their UTF-8 bytes' ids. Null and
    repeated ids are kept. Other columns are not read; an empty input gives an empty result.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_encoder(read_vocabulary(tokenizer_dir), decoded), "id long, ids array<int>" + ", text string" * decoded)


def decode_ids(rows: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``rows`` (``id``, ``ids``) with the ``text`` that the ids spell; no ids spell an empty text.

    A space in front of the text is left out, as encoding adds one. Bytes that are no
    UTF-8 become replacement characters.
    """
    return rows.select("id", F.col("ids").cast("array<int>").alias("ids")).mapInArrow(
        _decoder(read_vocabulary(tokenizer_dir)), "id long, ids array<int>, text string")
