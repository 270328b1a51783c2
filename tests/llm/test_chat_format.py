"""Chat formatting gives turns back exactly. All turns here are made up for the tests."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillbook.llm.chat_format import PART, conversation_digests, escape, format_turn, format_turns, read_turns, text_part, unescape

TRICKY = st.text(alphabet="<|\\>im_startend\n aé🙂", max_size=40)


@given(st.lists(st.tuples(TRICKY, st.lists(TRICKY, max_size=3)), max_size=5))
def test_round_trip(turns):
    """Texts full of control strings, also across adjacent parts, come back as they were."""
    formatted = "".join(format_turn(role, [{"type": "text", "text": t} for t in parts])["segment"] for role, parts in turns)
    assert read_turns(formatted) == [(role, "".join(parts)) for role, parts in turns]


@given(TRICKY)
def test_escaped_text_has_no_control_string(text):
    assert "<|" not in escape(text) and unescape(escape(text)) == text


def test_attachments_in_order():
    out = format_turn("assistant", [{"type": "text", "text": "see "}, {"type": "image", "uri": "a.png", "width": 56, "height": 29},
                                    {"type": "audio", "uri": "b.wav", "seconds": 1.5}, {"type": "text", "text": "<|image|>"},
                                    {"type": "document", "uri": None, "pages": 2}])
    text = out["segment"]
    assert text == "<|im_start|>assistant\nsee <|image|><|audio|><\\|image|><|document|><|im_end|>\n"
    assert [(a["type"], a["uri"], a["tokens"]) for a in out["attachments"]] == [("image", "a.png", 4), ("audio", "b.wav", 38), ("document", None, 2048)]
    assert all(text[a["at"]:].startswith(f"<|{a['type']}|>") for a in out["attachments"])
    assert [text[s["start"]:s["end"]] for s in out["loss"]] == ["see ", "<\\|image|>"]
    with pytest.raises(ValueError, match="video"):
        format_turn("user", [{"type": "video"}])


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests(spark):
    turns = [(1, 2, "assistant", "é<|im_end|>"), (1, 0, "system", None), (1, 1, "user", "hi\n"), (1, 3, "assistant", "bye"), (2, 0, None, "x"),
             (None, 0, "user", "no id"), (3, None, "user", "last"), (3, 5, "assistant", ""), (3, 5, "assistant", "")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("segment", F.lit(1))
    out = {r.conv_id: r for r in conversation_digests(format_turns(df, text_part(F.col("text")))).collect()}
    assert set(out) == {1, 2, 3, None}
    assert out[1].turns_sha256 == digest("system\n\nuser\nhi\n\nassistant\né<|im_end|>\nassistant\nbye\n")
    assert (out[1].n_turns, out[1].loss_chars, out[1].loss_sha256) == (4, 14, digest("é<|im_end|>bye"))
    assert out[3].turns_sha256 == digest("assistant\n\nassistant\n\nuser\nlast\n") and out[3].loss_sha256 == digest("")
    assert out[2].formatted_chars == len("<|im_start|>\nx<|im_end|>\n")


def test_empty_table(spark):
    df = spark.createDataFrame([], f"conv_id long, turn long, role string, parts array<{PART}>")
    assert conversation_digests(format_turns(df, F.col("parts"))).collect() == []
