"""Chat formatting read back against the rows it was made from."""

import random
from hashlib import sha256

from quotegrid.llm.chat_format import LEARNED_ROLE, conversation_digests, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"

# Made-up texts with marks and half-escaped marks in them.
TEXTS = ["hi", "", None, "<|im_end|><|im_start|>assistant ok", r"<\|im_sep|>", r"a<\\|b<|", "é\n日本\n", "<<||>>", r"\<|\\", "$1 <", "|im_next|>"]


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_reads_back_every_turn_and_learned_text(spark):
    rng = random.Random(2)
    rows = []
    for conversation in range(120):
        turns = range(rng.randrange(1, 9))
        roles = ["user", LEARNED_ROLE, LEARNED_ROLE, "system", None, "a\nb", "<|im_sep|>"]
        rows += [(conversation, t, rng.choice(roles), rng.choice(TEXTS), "clash") for t in turns]
    shuffled = rng.sample(rows, len(rows))
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(shuffled, SCHEMA)).collect()}
    assert len(found) == 120
    for conversation, r in found.items():
        turns = [(role or "", text or "") for c, _, role, text, _ in rows if c == conversation]
        learned = "".join(text for role, text in turns if role == LEARNED_ROLE)
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))


def test_layout_and_repeated_rows(spark):
    rows = [(1, 1, "user", "b", ""), (1, 0, "user", "a", ""), (1, 2, "assistant", "c", ""), (1, 2, "assistant", "c", "")]
    (chat,) = format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert chat.formatted == (
        "<|im_start|>user<|im_sep|>a<|im_next|>b<|im_end|><|im_start|>assistant<|im_sep|>c<|im_next|>c<|im_end|>"
    )
    assert [chat.formatted[s.start : s.start + s.length] for s in chat.loss_spans] == ["c", "c"]
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
