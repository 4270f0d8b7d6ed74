"""Chat conversations as training text that a deterministic parser reads back exactly.

Each turn sits between control strings of its role. Texts are rendered as they are, the
result is parsed, and turns that come back differently are escaped until the parse equals
the source: inside a text, a string that reads like a control string gets one more backslash
after its first character. Reading takes that backslash away again.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN = "<s>"
TURN_MARKS = {"system": ("<<SYS>>\n", "\n<</SYS>>"), "user": ("[INST] ", " [/INST]"), "assistant": (" ", "</s>")}
OTHER_ROLE = ("<<ROLE>>", "<</ROLE>>")  # any other role: its name between these, then the text up to END_OTHER
END_OTHER = "<</TURN>>"

# Strings the parser looks for, split after the first character so that backslashes fit in.
_NAMES = r"(/?s>|/?INST\]|</?SYS>>|</?ROLE>>|</TURN>>)"
_CONFLICT = re.compile(rf"([<\[])(\\*){_NAMES}")
_ESCAPED = re.compile(rf"([<\[])\\(\\*){_NAMES}")

Turn = tuple[str, str]


def escape(text: str) -> str:
    return _CONFLICT.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[Turn]) -> str:
    """The template around (role, text) turns whose texts are already safe."""
    parts = [BEGIN]
    for role, text in turns:
        if role in TURN_MARKS:
            before, after = TURN_MARKS[role]
        else:
            before, after = escape(role).join(OTHER_ROLE), END_OTHER
        parts += before, text, after
    return "".join(parts)


def parse(formatted: str) -> list[tuple[str, int, int]] | None:
    """(role, start, end) of each turn's text in ``formatted``, or None where the grammar
    doesn't hold. What comes next is decided by the characters at hand, without going back."""
    if not formatted.startswith(BEGIN):
        return None
    at, turns = len(BEGIN), []
    while at < len(formatted):
        role = next((r for r, (before, _) in TURN_MARKS.items() if formatted.startswith(before, at)), None)
        if role is not None:
            before, after = TURN_MARKS[role]
            start = at + len(before)
        elif formatted.startswith(OTHER_ROLE[0], at):
            stop = formatted.find(OTHER_ROLE[1], at)
            if stop < 0:
                return None
            role, start, after = unescape(formatted[at + len(OTHER_ROLE[0]):stop]), stop + len(OTHER_ROLE[1]), END_OTHER
        else:
            return None
        end = formatted.find(after, start)
        if end < 0:
            return None
        turns.append((role, start, end))
        at = end + len(after)
    return turns


def read_back(formatted: str) -> list[Turn] | None:
    turns = parse(formatted)
    return turns if turns is None else [(role, unescape(formatted[a:b])) for role, a, b in turns]


def format_conversation(turns: list[Turn]) -> str:
    """The formatted conversation, from which ``read_back`` gives exactly ``turns``."""
    texts = list(turns)
    formatted = render(texts)
    if read_back(formatted) == turns:
        return formatted
    # first the turns that don't survive on their own, then, should texts conflict together, all
    for conflicts in (lambda turn: read_back(render([turn])) != [turn], lambda turn: True):
        texts = [(role, escape(text)) if conflicts((role, text)) else (role, text) for role, text in turns]
        formatted = render(texts)
        if read_back(formatted) == turns:
            return formatted
    raise ValueError("a conversation can't be formatted reversibly")


def format_conversations(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """(conv_col, formatted, turns, loss_spans) per conversation.

    ``formatted`` is the training text, ``turns`` what the parser reads back from it, and
    ``loss_spans`` the (start, end) code points of the assistant texts, the part to train on.
    Rows are ordered by turn, null turns first, ties by role and text; repeated rows are
    turns of their own. A null role or text is empty, and an unknown role keeps its name.
    Rows with a null conversation form one. Other columns are not read."""
    key_type = rows.schema[conv_col].dataType.simpleString()
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    grouped = rows.groupBy(conv_col).agg(F.sort_array(F.collect_list(turn)).alias("_turns")).select(
        conv_col, F.col("_turns.role").alias("_roles"), F.col("_turns.text").alias("_texts"))
    turn_type = pa.struct([("role", pa.string()), ("text", pa.string())])
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def run(batches):
        for batch in batches:
            formatted, turns, spans = [], [], []
            for roles, texts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                text = format_conversation(list(zip(roles, texts, strict=True)))
                parsed = parse(text)
                formatted.append(text)
                turns.append([{"role": r, "text": unescape(text[a:b])} for r, a, b in parsed])
                spans.append([{"start": a, "end": b} for r, a, b in parsed if r == "assistant"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(formatted, pa.string()), pa.array(turns, pa.list_(turn_type)),
                 pa.array(spans, pa.list_(span_type))], [conv_col, "formatted", "turns", "loss_spans"])

    return grouped.mapInArrow(run, f"`{conv_col}` {key_type}, formatted string, "
                                   "turns array<struct<role:string,text:string>>, "
                                   "loss_spans array<struct<start:bigint,end:bigint>>")


def conversation_digests(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Sizes and SHA-256 digests of what was read back: all turns (role, line feed, text, line
    feed), and the text under the loss spans, unescaped."""
    backslash = _ESCAPED.pattern
    spans = F.transform("loss_spans", lambda s: F.regexp_replace(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")),
        F.lit(backslash), F.lit("$1$2$3")))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted.withColumn("_loss", F.array_join(spans, ""))
            .select(conv_col, F.size("turns").cast("bigint").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                    F.length("_loss").cast("bigint").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars")))
