"""Results of the ready-made corpus jobs against plain Python, on small tables with odd rows made up for the tests."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from tokenizers import Tokenizer

from lakestage.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = " ".join(f"passage{i}" for i in range(40))
# The credentials are invented.
TEXTS = [
    None, "", " \n\t", "123 !?", "One two THREE four", "One two THREE four", "Ünï çødé 漢字 🙂 x <|endoftext|>", "é" * 300,
    f"before {PASSAGE} after", f"{PASSAGE} and {PASSAGE[:260]}", "line\nline\nother line\n\nline #1 & <2>", "again and again and again and again",
    "🙂 password = 'hunter22x' token:short API_KEY: abc.def-ghi", "AKIA" + "Q7" * 9 + " " + "0af3" * 7 + " AKIASHORT secret=" + "ab12" * 8,
    " ".join(f"w{i % 977}x{i % 13}" for i in range(6000)), " ".join(f"plain{i}" for i in range(60)),
]
ROWS = [(i, t, ("en", "fr", None)[i % 3], ("b", "a", None, "Ä")[i % 4]) for i, t in enumerate(TEXTS)]
DOCUMENTS = "doc_id long, text string, lang string, source string"


def digest(data) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    return stored_tables(spark, tmp_path_factory.mktemp("tables"), ROWS)


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory) -> str:
    return stored_tables(spark, tmp_path_factory.mktemp("empty"), [])


def stored_tables(spark, folder, rows) -> str:
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    vectors = [(i, [float(i % 7) - 3, 0.3 * (i % 11), -1 / (i + 1)]) for i in range(301)] + [(400, None), (500, [1.0, None, 2.0]), (600, [float("nan")] * 3)]
    spark.createDataFrame(vectors if rows else [], "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def by_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(ROWS)))
    return {r["doc_id"]: tuple(r)[1:] for r in rows}


def test_tokens(spark, tables):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    want = {}
    for i, text, *_ in ROWS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        want[i] = (len(ids), digest(b"".join(t.to_bytes(4, "little") for t in ids)), digest(decoded))
    assert by_id(queries.bpe_round_trip(spark, tables), "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_repeated_strings(spark, tables):
    data = {i: (text or "").encode() for i, text, *_ in ROWS}
    seen = Counter(b[k : k + 200] for b in data.values() for k in range(len(b) - 199))
    want = {}
    for i, b in data.items():
        gone = bytearray(len(b))
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        kept = bytes(x for x, g in zip(b, gone) if not g)
        want[i] = (len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), digest(kept))
    assert sum(w[1] for w in want.values()) > 1000
    assert by_id(queries.repeated_strings(spark, tables), "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def secrets_of(text):
    kinds = [
        ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    ]
    found = [(m.start(), k, m.end(), kind) for k, (kind, p, g, least) in enumerate(kinds) for m in re.finditer(p, text) if len(m[g]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_secret_findings(spark, tables):
    want = {}
    for i, text, *_ in ROWS:
        found = secrets_of(text or "")
        counts = Counter(kind for kind, *_ in found)
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)
        want[i] = (counts["assign"], counts["access"], counts["hex"], digest(spans), spans)
    assert want[12][0] == 2 and want[13][:3] == (1, 1, 2)
    assert by_id(queries.secret_findings(spark, tables), "n_assign", "n_access", "n_hex", "base_sha256", "spans") == want


def test_simhash_groups(spark, tables):
    prints = {}
    for i, text, *_ in ROWS:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        h = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert by_id(queries.simhash_groups(spark, tables), "fingerprint", "component_id") == {i: (f"{f:016x}", group[i]) for i, f in prints.items()}


def test_quality_rules(spark, tables):
    want = {}
    for i, text, *_ in ROWS:
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
    report = queries.quality_rules(spark, tables)
    got = by_id(report, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert got == want
    assert not any(r["kept"] for r in report.where("base_failed").collect())


def test_curve_sharding(spark, tables):
    rows = queries.curve_sharding(spark, tables).collect()
    sized = {i: (len((text or "").encode()) + 16, zlib.crc32((text or "").encode())) for i, text, *_ in ROWS}
    assert {r["doc_id"]: (r["size"], r["text_crc32"] or 0) for r in rows} == sized and len(rows) == len(ROWS)
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["law"] == "rows" and r["grown_shard"] is None and 0 <= r["shard"] < 40
    assert all(s == [0] for s in slots.values())


def test_source_mixture(spark, tables):
    rows = queries.source_mixture(spark, tables).collect()
    sizes = {i: len(WORD.findall(text or "")) for i, text, *_ in ROWS}
    of_source = defaultdict(int)
    for i, _, _, source in ROWS:
        of_source[source] += sizes[i]
    assert {r["doc_id"]: (r["size"], r["source_size"]) for r in rows} == {i: (sizes[i], of_source[s]) for i, _, _, s in ROWS}
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)


def test_language_labels(spark, tables):
    got = by_id(queries.language_labels(spark, tables), "held_out", "lang_pred", "score")
    for i, text, *_ in ROWS:
        held_out, lang, score = got[i]
        assert held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= score <= 1
        assert lang in (("en", "fr") if any(map(str.isalpha, text or "")) else ("und",))


def test_nearest_vectors(spark, tables):
    vectors = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{tables}/embeddings.parquet").where("vec_id < 400").collect()}
    whole = {i: [int(1024 * x // 1) for x in v] for i, v in vectors.items()}
    want = []
    for q in (0, 100, 200, 300):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    found = queries.nearest_vectors(spark, tables)
    assert found.columns == ["query_id", "rank", "vec_id", "score"] and sorted(map(tuple, found.collect())) == want


@pytest.mark.parametrize(
    "job",
    [
        queries.bpe_round_trip, queries.repeated_strings, queries.secret_findings, queries.simhash_groups, queries.quality_rules,
        queries.curve_sharding, queries.source_mixture, queries.language_labels, queries.nearest_vectors, queries.phrase_collocations,
    ],
)
def test_no_rows(spark, no_rows, job):
    assert job(spark, no_rows).count() == 0
