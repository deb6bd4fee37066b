import random
from collections import Counter

import pytest

from encore.llm import suffix_dedup
from encore.llm.suffix_dedup import WIDTH, without_repeats


def expected(rows):
    docs = {i: (t or "").encode() for i, t in rows}
    n = Counter(t[k : k + WIDTH] for t in docs.values() for k in range(len(t) - WIDTH + 1))
    out = {}
    for i, t in docs.items():
        gone = bytearray(len(t))
        for k in range(len(t) - WIDTH + 1):
            if n[t[k : k + WIDTH]] > 1:
                gone[k : k + WIDTH] = b"\1" * WIDTH
        out[i] = (len(t), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), bytes(c for c, g in zip(t, gone) if not g))
    return out


@pytest.mark.parametrize("spans", [1, 10_000])
def test_remainders_match_counting_every_string(frame, monkeypatch, spans):
    monkeypatch.setattr(suffix_dedup, "SHARD_SPANS", spans)
    rng = random.Random(spans)
    shared = ["".join(rng.choices("abcdé ", k=k)) for k in (100, 399, 400, 401, 900, 2500)]
    texts = []
    for _ in range(40):
        t = ""
        for _ in range(rng.choice([1, 2, 3])):
            part = rng.choice(shared) if rng.random() < 0.6 else "".join(rng.choices("abcd é", k=rng.choice([5, 300, 800])))
            k = rng.randrange(len(part))
            t += part[:k] + "Z" + part[k + 1 :] if rng.random() < 0.4 else part
        texts.append(t)
    texts += [None, "", "a", "x" * 5000, "xy" * 300, texts[0], texts[1]]
    rows = list(enumerate(texts))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(frame(rows)).collect()}
    assert got == expected(rows)


def test_no_rows(frame):
    assert without_repeats(frame([])).count() == 0
