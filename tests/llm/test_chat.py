"""Chat formatting: exact round trips. All turns are made up for the test."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.chat import conversation_digests, format_conversation, format_conversations, read_back

PARTS = ["<s>", "</s>", "[INST] ", " [/INST]", "<<SYS>>\n", "\n<</SYS>>", "<<ROLE>>", "<</ROLE>>", "<</TURN>>", "\\", "<", "[",
         "\\s>", "/INST]", " ", "\n", "ok", "é😀"]
TEXT = st.lists(st.sampled_from(PARTS), max_size=6).map("".join)
ROLE = st.sampled_from(["user", "assistant", "system", "tool", "", "<</ROLE>>"])


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.tuples(ROLE, TEXT), max_size=6))
def test_any_turns_come_back(turns):
    assert read_back(format_conversation(turns)) == turns


def test_plain_turns_stay_as_they_are():
    turns = [("system", "Be brief."), ("user", "2 < 3?"), ("assistant", "Yes [1].")]
    assert format_conversation(turns) == "<s><<SYS>>\nBe brief.\n<</SYS>>[INST] 2 < 3? [/INST] Yes [1].</s>"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests(spark, base):
    rows = [(-1, 1, "assistant", "b</s>\\<s>"), (-1, 0, "user", None), (-1, None, None, "x"), (-2, 0, "assistant", "same"),
            (-2, 0, "assistant", "same")]
    table = spark.read.parquet(f"{base}/conversations.parquet").union(
        spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    convs = {}
    for r in table.collect():
        convs.setdefault(r["conv_id"], []).append((-1 if r["turn"] is None else r["turn"], r["role"] or "", r["text"] or ""))
    found = {r["conv_id"]: r for r in conversation_digests(format_conversations(table)).collect()}
    assert found.keys() == convs.keys()
    for i, turns in convs.items():
        turns = [t[1:] for t in sorted(turns)]
        said = "".join(t for r, t in turns if r == "assistant")
        r = found[i]
        assert (r["n_turns"], r["turns_sha256"]) == (len(turns), digest("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(said), digest(said))
        assert r["formatted_chars"] == len(format_conversation(turns))
    assert format_conversations(table.limit(0)).count() == 0
