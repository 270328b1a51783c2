"""Format chat turns with typed content parts for training.

A visitor flattens the parts of a turn: text is kept, and an image, a sound or a document
becomes a placeholder whose attachment and number of tokens are recorded. Each turn is
formatted on its own, so a conversation of any length spreads over tasks; its training
text is its turns' segments in order.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|newline|>"
TRAINED_ROLES = frozenset({"assistant"})

PART = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
SEGMENT = ("segment string, loss array<struct<start: int, end: int>>, "
           "attachments array<struct<type: string, uri: string, at: int, tokens: long>>, attachment_tokens long")


def escape(text: str) -> str:
    """Text without control strings: each ``<|`` gets a backslash inside, as does each that has some already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


class Flattener:
    """Visits the parts of one turn in order and builds its content."""

    PATCH = 28  # pixels along the side of an image patch that takes one token
    SOUND_TOKENS = 25  # per second
    PAGE_TOKENS = 1024

    def __init__(self):
        self.pieces: list[str] = []
        self.length = 0
        self.text: list[str] = []  # adjacent text parts, escaped together because a control string may span them
        self.spans: list[dict] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        kind = part.get("type") or "text"
        getattr(self, f"visit_{kind}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self.text.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil((part.get(side) or 1) / self.PATCH) for side in ("width", "height"))
        self.attach("image", part, across * down)

    def visit_audio(self, part: dict) -> None:
        self.attach("audio", part, math.ceil((part.get("seconds") or 0) * self.SOUND_TOKENS))

    def visit_document(self, part: dict) -> None:
        self.attach("document", part, (part.get("pages") or 1) * self.PAGE_TOKENS)

    def visit_other(self, part: dict) -> None:
        raise ValueError(f"unknown content part {part.get('type')!r}")

    def attach(self, kind: str, part: dict, tokens: int) -> None:
        self.end_text()
        self.attachments.append({"type": kind, "uri": part.get("uri"), "at": self.length, "tokens": tokens})
        self.add(f"<|{kind}|>")

    def end_text(self) -> None:
        text = escape("".join(self.text))
        self.text.clear()
        if text:
            self.spans.append({"start": self.length, "end": self.length + len(text)})
            self.add(text)

    def add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)


def format_turn(role: str | None, parts: list[dict] | None) -> dict:
    """One turn's segment, the spans in it that count for the loss, and its attachments."""
    flat = Flattener()
    flat.add(START + escape(role or "").replace("\n", BREAK) + "\n")
    for part in parts or []:
        flat.visit(part or {})
    flat.end_text()
    flat.add(END)
    return {"segment": "".join(flat.pieces), "loss": flat.spans if role in TRAINED_ROLES else [], "attachments": flat.attachments,
            "attachment_tokens": sum(a["tokens"] for a in flat.attachments)}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a training text; attachments stay as placeholders."""
    turns = []
    for turn in formatted.split(START)[1:]:
        head, _, content = turn.removesuffix(END).partition("\n")
        turns.append((unescape(head.replace(BREAK, "\n")), unescape(content)))
    return turns


def text_part(text: Column) -> Column:
    """Content parts of a turn that has text only."""
    return F.array(F.from_json(F.lit('{"type": "text"}'), PART).withField("text", text))


def format_turns(turns: DataFrame, parts: Column, role_column: str = "role", keep: tuple[str, ...] = ("conv_id", "turn")) -> DataFrame:
    """The training segment of every turn.

    ``parts`` gives a turn's content as an array of ``PART``. Returns the ``keep``
    columns, ``segment``, ``loss`` (spans of code points in the segment to train on: the
    texts of assistant turns), ``attachments`` (type, reference, place of the
    placeholder and tokens it expands to, in order) and ``attachment_tokens``. Control
    strings in texts and roles are escaped so that ``read_turns`` gives the originals
    back. A null role or text is empty, null parts are no content; an unknown part type
    is an error. Other columns are not read; an empty input gives an empty result.
    """
    given = turns.select(F.col(role_column).alias("_role"), parts.alias("_parts"), *keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        refs = pa.list_(pa.struct([("type", pa.string()), ("uri", pa.string()), ("at", pa.int32()), ("tokens", pa.int64())]))
        types = {"segment": pa.string(), "loss": spans, "attachments": refs, "attachment_tokens": pa.int64()}
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                rows = [format_turn(r.as_py(), p.as_py()) for r, p in zip(part.column(0), part.column(1), strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[2:], *(pa.array([r[k] for r in rows], t) for k, t in types.items())],
                                                 names=[*keep, *types])

    return given.mapInArrow(run, StructType(given.schema.fields[2:] + StructType.fromDDL(SEGMENT).fields))


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of each conversation; only the current one's running digests are held."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    current, state, done = None, None, []
    for batch in batches:
        for conv, segment, loss in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3), strict=True):
            if state is None or conv != current:
                if state:
                    done.append((current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))
                current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            text = segment.as_py()
            for role, content in read_turns(text):
                state[0] += 1
                state[1].update(f"{role}\n{content}\n".encode())
            for span in loss.as_py():
                trained = unescape(text[span["start"]:span["end"]])
                state[2] += len(trained)
                state[3].update(trained.encode())
            state[4] += len(text)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names=names)
            done = []
    if state:
        last = (current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(last, types, strict=True)], names=names)


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Digests of what each conversation's segments say when read back.

    Takes the result of ``format_turns`` and returns per ``conv_id``: ``n_turns``, ``turns_sha256``
    (of role, newline, text, newline per turn), ``loss_chars`` and ``loss_sha256`` (of
    the texts to train on, one after another) and ``formatted_chars``. Turns are taken
    in order of ``turn``, null last, then of their segment; a null ``conv_id`` is a
    conversation of its own. A digest needs its conversation in order, so one task
    streams through it, whatever its length, without holding it.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_last(), F.col("segment")]
    return (segments.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "segment", "loss").repartition("conv_id").sortWithinPartitions(*order)
            .mapInArrow(_summarise, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
