import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from scoreloom.llm import lexical_search, secrets, vector_codes

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def rank_all(docs, items, most=10):
    """Scores every document for every item."""
    counted = [(i, Counter(TERMS.findall((t or "").translate(ASCII_LOWER)))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * k + 1))) for t, k in df.items()}
    rows = []
    for item_id, text in items:
        query = Counter(TERMS.findall((text or "").translate(ASCII_LOWER)))
        scored = []
        for doc_id, c in counted:
            m = 25 + 75 * c.total() * n_docs // n_terms
            score = sum(k * weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t, k in query.items() if t in c)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows += [(item_id, r + 1, s[3], -s[0]) for r, s in enumerate(sorted(scored)[:most])]
    return sorted(rows, key=str)


@pytest.mark.parametrize("most_terms", [4096, 12])
def test_search_ranks_as_scoring_everything_does(spark, monkeypatch, most_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", most_terms)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(40)] + ["É", "Ñandú", "naïve", "7"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(400)]
    docs += [(1000 + i, "Same, same words! w1 w2") for i in range(30)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "?!"), (None, "w1 w2 same"), (2003, "w3 " * 200_000), (5, "w5 w6 W5")]
    items = [(1, "SAME w1 w1"), (2, "w3 w4-w5 ñandú É"), (3, None), (4, "absent"), (None, "w7 7"), (1, "SAME w1 w1")]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(5)
    queries = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, key int")
    found = lexical_search.search(table, queries)
    assert sorted(map(tuple, found.collect()), key=str) == rank_all(docs, items[:-1])
    assert lexical_search.search(table.limit(0), queries).count() == 0
    assert lexical_search.search(table, queries.limit(0)).count() == 0


def test_ball_bounds_are_never_too_low_and_prune():
    rng = np.random.default_rng(2)
    kinds = rng.integers(0, 6, 600)
    points = np.where(np.arange(60) // 10 == kinds[:, None], rng.integers(0, 1000, (600, 60)), 0)
    query = np.zeros((1, 60))
    query[0, [3, 4, 17]] = 1, 2, 1
    tree = lexical_search.BallTree(points.astype(float))
    bounds = tree.bounds(query)[:, 0]
    exact = points[tree.order] @ query[0]
    assert sorted(tree.order) == list(range(600))
    assert all(exact[a:b].max() <= bound for a, b, bound in zip(tree.start, tree.stop, bounds))
    looked = []
    best = lexical_search.search_tree(tree, bounds, lambda rows: looked.extend(exact[rows]) or exact[rows].astype(int),
                                      tree.order, [])
    assert [s for s, _ in best] == sorted(exact, reverse=True)[:10]
    assert len(looked) < 300


def test_nearest_entries_match_comparing_with_all():
    rng = np.random.default_rng(1)
    points, entries = rng.integers(-9, 9, (2000, 3)), rng.integers(-9, 9, (16, 3))
    entries[7] = entries[2]  # equal entries and many ties
    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    chosen, found = vector_codes.nearest_entries(points, entries)
    assert (chosen == distances.argmin(axis=1)).all() and (found == distances.min(axis=1)).all()


def test_codebooks_match_plain_rounds(spark):
    rng = np.random.default_rng(5)
    good = [(int(i), [float(x) for x in rng.normal(size=20)], int(i) % 3 or None, "x") for i in rng.permutation(300)]
    good += [good[0], (900, [0.0] * 20, 1, "x"), (901, [1e30] * 20, 1, "x")]
    bad = [(901, None, 1, "x"), (902, [1.0] * 19 + [None], 1, "x"), (903, [float("nan")] * 20, 1, "x"),
           (904, [float("inf")] * 20, 1, "x"), (905, [1.0], 1, "x"), (-1, None, None, "x")]
    table = spark.createDataFrame(good + bad, "vec_id long, embedding array<float>, label int, code string").repartition(7)
    coded, books = vector_codes.compress_vectors(table)

    cells = np.floor(np.clip(np.array([r[1] for r in good], np.float32).astype(float) * 4096, -2.0 ** 26, 2.0 ** 26)).astype(int)
    parts = np.pad(cells, ((0, 0), (0, 4))).reshape(len(good), 8, 3)
    order = sorted(range(len(good)), key=lambda i: (good[i][0], cells[i].tolist()))
    want = parts[order[:16]].transpose(1, 0, 2).copy()

    def nearest():
        gaps = ((parts.transpose(1, 0, 2)[:, :, None] - want[:, None]) ** 2).sum(axis=3)
        return gaps.argmin(axis=2), gaps.min(axis=2).sum(axis=0)

    for _ in range(6):
        chosen, _ = nearest()
        for p in range(8):
            for k in set(chosen[p]):
                want[p, k] = parts[chosen[p] == k, p].sum(axis=0) // (chosen[p] == k).sum()
    chosen, error = nearest()
    assert (books == want).all()
    rows = sorted((r.vec_id, r.code, r.error) for r in coded.collect())
    assert rows == sorted((g[0], bytes(c.tolist()).hex(), int(e)) for g, c, e in zip(good, chosen.T.astype(np.uint8), error))
    assert np.allclose(vector_codes.decode("00" * 8, books)[:3] * 4096, want[0, 0])


def test_codes_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], None), (2, [3.0, 4.0], None)], "vec_id long, embedding array<float>, label int")
    coded, _ = vector_codes.compress_vectors(table)
    assert {r.vec_id: (r.code[:4], r.error) for r in coded.collect()} == {1: ("0000", 0), 2: ("0101", 0)}
    assert vector_codes.compress_vectors(table.limit(0))[0].count() == 0


# All credentials below are made up for these tests.
KEY = "AKIA" + "Q7" * 8
SECRET_TEXTS = ["", "no secret here", "password = hunter2hunter2", "é𝄞 token:'abcdefgh' and " + KEY, "secret=token :abcdefghi",
                "API_KEY=" + "0f" * 20 + " " + "ab" * 16 + "AKIA123", "PassWord: short", "passwd=" * 3 + "x" * 9,
                "-----BEGIN RSA PRIVATE KEY-----", "see https://user:pass123@host/x", None,
                "é token=abcdefgh1 " * 3000]


def plain_spans(text):
    text, spans = text or "", []
    name = "|".join("".join(f"[{c}{c.upper()}]" for c in word) for word in ("password", "passwd", "secret", "token"))
    assign = rf"""(?:{name}|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for order, (kind, pattern, group, least) in enumerate(
            [("assign", assign, 1, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]):
        spans += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [(kind, a, b) for a, _, kind, b in sorted(spans)]


def test_secrets_have_the_places_of_a_plain_search(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(SECRET_TEXTS)] + [(2, SECRET_TEXTS[2], "x"), (None, SECRET_TEXTS[3], "x")]
    files = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = secrets.scan_history(files, str(tmp_path / "ledger")).collect()
    got = sorted((str(r.doc_id), [(s.kind, s.start, s.stop) for s in r.spans if s.kind in secrets.COMMON_KINDS]) for r in found)
    assert got == sorted((str(i), plain_spans(t)) for i, t, _ in rows)
    kinds = {r.doc_id: [s.kind for s in r.spans] for r in found}
    assert kinds[8] == ["private_key"] and kinds[9] == ["url_login"]
    assert secrets.scan_history(files.limit(0), str(tmp_path / "empty")).count() == 0


def test_only_new_texts_and_new_rules_are_searched(spark, tmp_path):
    folder = str(tmp_path / "ledger")
    texts = ["token=abcdefgh", KEY, "plain"]
    files = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    secrets.scan_history(files, folder, secrets.RULES[:1])
    again = files.union(spark.createDataFrame([(7, "token=abcdefgh"), (8, "secret: 12345678")], files.schema))
    found = secrets.scan_history(again, folder, secrets.RULES[:2])
    ledger = Counter((bytes(r.blob), v) for r in spark.read.parquet(folder).collect() for v in r.versions)
    digests = {hashlib.sha256(t.encode()).digest() for t in [*texts, "secret: 12345678"]}
    assert ledger == {(d, rule.version): 1 for d in digests for rule in secrets.RULES[:2]}
    assert {r.doc_id: [s.kind for s in r.spans] for r in found.collect()} == {
        0: ["assign"], 1: ["access"], 2: [], 7: ["assign"], 8: ["assign"]}
    stricter = secrets.RULES[0]._replace(least=20)
    assert all(not r.spans for r in secrets.scan_history(again, folder, (stricter,)).collect())
