"""Periodic runs, chat formatting and collocations against plain-Python versions, on small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakestage.llm import chat, periods, phrases, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words, min_length=24):
    """Runs found by trying every period at every place: start, length, period."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        same = [words[i] == words[i + p] for i in range(len(words) - p)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i > start and i + p - start >= max(min_length, 3 * p):
                    found.setdefault((start, i + p), p)
                start = i + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_words(rng):
    words, kinds = [], rng.choice([1, 2, 3, 50])
    while len(words) < rng.choice([5, 60, 250]):
        if rng.random() < 0.5:
            unit = [rng.randrange(kinds) for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 17, 33]))]
            words += (unit * 9)[: rng.randrange(3, 200)]
        elif words and rng.random() < 0.5:
            words += (words[-rng.randrange(1, len(words) + 1) :] * 4)[:150]
        else:
            words += [rng.randrange(kinds) for _ in range(rng.randrange(1, 20))]
    return words


@pytest.mark.parametrize("min_length", [1, 3, 10, 24, 40])
def test_runs_equal_exhaustive_search(min_length):
    rng = random.Random(min_length)
    for _ in range(300):
        words = repetitive_words(rng)
        start, end, period = periods.find_runs(np.array([*words, 1000]), min_length)
        assert list(zip(start.tolist(), (end - start).tolist(), period.tolist())) == all_runs(words, min_length)


def test_wavelet_tree_orders_ranges():
    rng = np.random.default_rng(3)
    values = rng.permutation(500)
    tree = periods.WaveletTree(values, 9)
    lo = rng.integers(0, 499, 200)
    hi = rng.integers(lo + 1, 501)
    bound, n = rng.integers(0, 512, 200), (hi - lo) // 2
    assert tree.below(lo, hi, bound).tolist() == [int((values[a:b] < x).sum()) for a, b, x in zip(lo, hi, bound)]
    assert tree.nth(lo, hi, n).tolist() == [int(np.sort(values[a:b])[k]) for a, b, k in zip(lo, hi, n)]


def test_periodic_texts(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "a " * 100, "x\ty\n" * 40 + "tail", "é ü " * 30, " ".join(f"w{i}" for i in range(30_000)) + " z z" * 50]
    texts += [" ".join(map(str, repetitive_words(rng))) for _ in range(60)]
    rows = [(i // 2, t, "clash") for i, t in enumerate(texts)] + [(4, "a " * 100, "clash")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, periodic string")
    want = Counter()
    for i, text, _ in rows:
        words = WORD.findall(text or "")
        runs = all_runs(words) if len(words) < 1000 else [(len(words) - 100, 100, 1)]
        again = {k for s, n, p in runs for k in range(s + p, s + n)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        kept = " ".join(w for k, w in enumerate(words) if k not in again)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (lines, kept)]
        want[(i, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2], *digests)] += 1
    assert Counter(map(tuple, queries.periodic_texts(docs).collect())) == want
    assert periods.periodic_runs(docs).columns == docs.columns
    assert queries.periodic_texts(docs.limit(0)).count() == 0


# Conversations made up for the test; some texts hold the template's own marks or pieces of them.
MARKED = ["</s>[INST] ok [/INST]", r"<\s><\\s>[\INST][", "<<SYS>>$1\\", "<", "[TURN]x[:]y[/TURN]", "<</SYS>", "", None, "two\nlines 漢字 🙂"]


def test_conversations_read_back(spark):
    rng = random.Random(1)
    pieces = ["<", ">", "[", "]", "\\", "/", "s", "INST", "SYS", "TURN", ":", "<s>", "[/INST]", "\n", " ", "$1"]
    texts = MARKED + ["".join(rng.choices(pieces, k=12)) for _ in range(600)]
    roles = ["user", "assistant", "system", None, "tool", "[INST]", "a[:]b"]
    rows = [(i // 7, i % 7, rng.choice(roles), t, "x") for i, t in enumerate(texts)]
    rows += [(900, 0, "user", "hi", "x")] * 2 + [(901, None, "user", "when?", "x"), (901, 0, "assistant", "a" * 300_000, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments string")
    by_conversation = defaultdict(list)
    for c, turn, role, text, _ in rows:
        by_conversation[c].append((-1 if turn is None else turn, role or "", text or ""))
    got = {r["conv_id"]: r for r in queries.chat_digests(turns).collect()}
    assert set(got) == set(by_conversation)
    for c, found in by_conversation.items():
        found.sort()
        learned = "".join(t for _, role, t in found if role == "assistant")
        assert got[c]["n_turns"] == len(found) and got[c]["loss_chars"] == len(learned)
        assert got[c]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in found).encode()).hexdigest()
        assert got[c]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert got[900]["wrong_turn"] == 2 and got[901]["wrong_turn"] is None
    assert queries.chat_digests(turns.limit(0)).count() == 0


def test_segments_and_template(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a <s> b"), (1, 1, "assistant", "c")], "conv_id int, turn int, role string, text string")
    row = chat.format_conversations(turns).first()
    assert [tuple(s) for s in row["segments"]] == [
        ("[INST]", False), (r"a <\s> b", False), ("[/INST]", False), ("<s>", False), ("c", True), ("</s>", False)
    ]
    with pytest.raises(ValueError):
        chat.Template({"user": chat.Role("<a>", "><a", ("",))})


def best_phrases(rows, min_count, top):
    """Collocations from counts of all phrases."""
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    want = []
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in frequent.items():
            if len(p) == 2 and any(100 * b >= 50 * a for q, b in frequent.items() if len(q) == 3 and p in (q[:2], q[1:])):
                continue
            score, _, left, right = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        want += [(lang, i + 1, p.decode(), -a, x, y, n[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(ranked)[:top])]
    return sorted(want)


@pytest.mark.parametrize("min_count,top", [(10, 2000), (3, 15)])
def test_collocations_equal_full_count(spark, monkeypatch, min_count, top):
    monkeypatch.setattr(phrases, "BATCH_BYTES", 5000)  # many small batches, whose counts have to be added up
    rng = random.Random(min_count)
    words = [f"w{i}" for i in range(40)] + ["New", "york", "city", "É", "nbsp inside", "a\tb"]
    text = lambda: "".join(rng.choice(words[:: rng.choice([1, 3])]) + rng.choice("     .,\n") for _ in range(rng.randrange(120)))
    rows = [(i, text(), rng.choice(["en", "en", "fr", None])) for i in range(400)]
    rows += [(1, "New York City " * 30, "en")] * 3 + [(None, None, "en"), (7, "", "xx"), (8, "x " * 20_000, "fr")]
    rows += [(5000 + i, f"only here, only here {i}", "de") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = phrases.collocations(docs, min_count, top)
    assert sorted(map(tuple, got.collect())) == best_phrases(rows, min_count, top)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_passes_go_on_until_the_border_is_closed(spark, monkeypatch):
    """Phrases that the sample cannot know are still counted in full."""
    monkeypatch.setattr(phrases, "SAMPLE", 1_000_000_007)
    rows = [(i, "red green blue", "en") for i in range(12)]
    found = phrases.frequent_phrases(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r["phrase"]: r["n"] for r in found.where("words > 0").collect()} == dict.fromkeys(
        ["red", "green", "blue", "red green", "green blue", "red green blue"], 12
    )
