import pytest

from encore.llm import chat

# Made-up turns for this test.
LOG = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "hello"),
    (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (2, 2, "user", "bye"),
    (3, 0, "user", "hi"), (3, 1, "assistant", "hello"), (3, 2, "user", "bye"),
    (4, 5, "user", "hi"), (4, 9, "assistant", "other"), (4, 9, "assistant", "other"),
    (5, 0, None, None), (6, 0, "", ""), (7, None, "system", "x"), (7, 0, "user", "y" * 70000),
    (None, 0, "user", "hi"), (None, 1, "assistant", "no id"),
]


def expected(log):
    groups = {}
    for conv, turn, role, text in set(log):
        groups.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    whole = {c: [t[1:] for t in sorted(g)] for c, g in groups.items()}
    out = {}
    for c, g in whole.items():
        longer = any(len(o) > len(g) and o[: len(g)] == g for o in whole.values())
        first = min((o for o in whole if whole[o] == g), key=lambda o: (o is None, o))
        if not longer and c == first:
            out[c] = "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in g)
    return out


@pytest.mark.parametrize("segment", [2, 1000])
def test_only_the_longest_form_of_a_conversation_stays(spark, monkeypatch, segment):
    monkeypatch.setattr(chat, "SEGMENT", segment)
    log = spark.createDataFrame([(*r, "x") for r in LOG], "conv_id long, turn long, role string, text string, number string").repartition(3)
    texts = {}
    for r in chat.render_conversations(log).orderBy("segment").collect():
        texts[r.conv_id] = texts.get(r.conv_id, "") + r.text
    assert texts == expected(LOG)
    assert chat.render_conversations(log.where("false")).count() == 0
