import random
import re

from encore.llm.substring_dedup import WIDTH, without_repeats


def expected(rows):
    docs = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    seen, out = set(), {}
    for i in sorted(docs):
        w, gone = docs[i], set()
        for k in range(len(w) - WIDTH + 1):
            window = tuple(w[k : k + WIDTH])
            if window in seen:
                gone.update(range(k, k + WIDTH))
            seen.add(window)
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def passages(rng, n=60):
    """Texts put together from shared pieces, with small changes and repeated words."""
    vocabulary = [f"w{i}" for i in range(50)] + ["é", "x"]
    shared = [rng.choices(vocabulary, k=rng.choice([10, 19, 20, 21, 45, 150])) for _ in range(8)]
    texts = []
    for _ in range(n):
        w = []
        for _ in range(rng.choice([1, 2, 4])):
            part = list(rng.choice(shared)) if rng.random() < 0.6 else rng.choices(vocabulary, k=rng.choice([1, 15, 60]))
            if rng.random() < 0.3:
                part[rng.randrange(len(part))] = rng.choice(vocabulary)
            w += part * rng.choice([1, 1, 1, 3])
        texts.append(rng.choice(["", " ", "\n"]) + "".join(x + rng.choice([" ", "\t\n"]) for x in w))
    return texts + [None, "", " ", "a", "x " * 50, "x " * 40000, "ab ab c " * 12] + texts[:3]


def test_remainders_match_looking_at_every_window(frame):
    rows = list(enumerate(passages(random.Random(11))))
    got = {r[0]: tuple(r)[1:] for r in without_repeats(frame(rows)).collect()}
    assert got == expected(rows)
    assert without_repeats(frame([])).count() == 0


def test_rows_without_id_stay_whole(frame):
    text = " ".join(f"w{i}" for i in range(30))
    got = without_repeats(frame([(None, text), (1, text), (2, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 0), (2, 30)]
