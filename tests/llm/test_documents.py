"""Deduplication, quality rules, packing and encoding of small made-up documents.

The rows include missing ids, null, empty and very long texts, repeated rows,
and columns named like those that the operators use on their way.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from scoreloom.llm import (bpe, exact_dedup, licenses, near_dedup, packing, quality_classifier, quality_rules,
                           substring_dedup)

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, row string, key_id long, key_tag long,"
          " n int, tag string, size long, digest string, begins string, stratum string, kept string, n_words long")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts():
    random.seed(5)
    vocabulary = ["".join(random.choices("abcdefghiéß", k=random.randint(2, 7))) for _ in range(300)]
    prose = lambda n: " ".join(random.choices(vocabulary, k=n))
    passage = prose(45)
    found = [prose(random.randint(12, 80)) for _ in range(40)]
    found += [f"{prose(15)}\n{passage}\t{prose(9)}" for _ in range(6)] + [passage, f" {passage} {passage}\n"]
    found += [found[0], found[0].upper(), found[1] + " Z", found[2] + "  ", "", None, " \n ", "one", "\x1c\x85 word"]
    found += [prose(9000), "x" * 20_000, "Same line here\n" * 30, "The MIT License. mit LICENSE"]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, ("en", None)[i % 2], "s", 0) for i, text in enumerate(texts)]
    return spark.createDataFrame([(*row, *[None] * 11) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark, docs):
    """The documents with some rows repeated, ids missing, and one id given to several texts."""
    again = docs.filter("doc_id % 7 = 0")
    return docs.unionByName(again).unionByName(again.withColumn("doc_id", F.lit(None).cast("long"))).unionByName(
        docs.filter("doc_id % 9 = 1").withColumn("doc_id", F.lit(3).cast("long"))).cache()


STAGES = {
    "exact": exact_dedup.drop_copies,
    "near": near_dedup.drop_near_copies,
    "passages": substring_dedup.cut_repeats,
    "rules": lambda docs: quality_rules.keep_good(docs, docs.sparkSession.createDataFrame(
        [(1, 1), (1, 0), (2, None), (None, 1)], "doc_id long, quality int")),
}


@pytest.mark.parametrize("name", STAGES)
def test_stages_keep_columns_and_survive_odd_rows(odd, name):
    result = STAGES[name](odd)
    assert result.dtypes == odd.dtypes
    assert result.count() > 0
    assert STAGES[name](odd.limit(0)).count() == 0


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[lower_ascii(text or "")].append(i)
    want = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).digest())
            for text, ids in groups.items() for i in ids}
    found = exact_dedup.find_copies(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in found} == want
    assert len(found) == len(texts)
    assert {r.doc_id for r in exact_dedup.drop_copies(docs).collect()} == {v[0] for v in want.values()}


def test_exact_dedup_leaves_one_of_repeated_rows(odd):
    left = [lower_ascii(r.text or "") for r in exact_dedup.drop_copies(odd).collect()]
    assert len(left) == len(set(left)) == len({lower_ascii(r.text or "") for r in odd.collect()})


def test_perfect_hash_numbers_every_digest_once():
    import numpy as np
    digests = np.frombuffer(b"".join(hashlib.sha256(str(i).encode()).digest() for i in range(5000)), np.uint64)
    levels = exact_dedup.build_hash(digests.reshape(-1, 4))
    assert sorted(exact_dedup.hash_numbers(levels, digests.reshape(-1, 4))) == list(range(5000))


def fingerprint(text):
    words = WORD.findall(lower_ascii(text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0


def smallest_reachable(ids_by_print, bits=2):
    """Smallest id in the component of every fingerprint, comparing all pairs."""
    parent = {p: p for p in ids_by_print}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a in ids_by_print:
        for b in ids_by_print:
            if (a ^ b).bit_count() <= bits:
                parent[root(a)] = root(b)
    low = defaultdict(list)
    for p, ids in ids_by_print.items():
        low[root(p)] += ids
    return {p: min(low[root(p)]) for p in ids_by_print}


def test_near_copies(docs, texts):
    prints = {i: fingerprint(text) for i, text in enumerate(texts)}
    by_print = defaultdict(list)
    for i, p in prints.items():
        by_print[p].append(i)
    low = smallest_reachable(by_print)
    found = near_dedup.find_near_copies(docs).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in found} == {
        i: (p, low[p]) for i, p in prints.items()}


@pytest.mark.parametrize("crowded", [2, 1000])
def test_similar_fingerprints_connect_as_all_pairs_do(spark, crowded):
    random.seed(crowded)
    prints = {random.getrandbits(64) for _ in range(60)}
    for _ in range(6):
        prints |= {p ^ 1 << random.randrange(64) ^ 1 << random.randrange(64) for p in random.sample(sorted(prints), 40)}
    signed = [(p - (p >> 63 << 64),) for p in prints]
    links = near_dedup.similar_fingerprints(spark.createDataFrame(signed, "fingerprint long"), crowded)
    labels = near_dedup.connected_components(links).collect()
    groups = defaultdict(set)
    for r in labels:
        groups[r.label].add(r.node % (1 << 64))
    low = smallest_reachable({p: [p] for p in prints})
    want = defaultdict(set)
    for p, root in low.items():
        want[root].add(p)
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_long_chain_is_one_component(spark):
    from scoreloom.llm.components import connected_components
    chain = list(range(200))
    random.seed(1)
    random.shuffle(chain)
    labels = connected_components(spark.createDataFrame(list(zip(chain, chain[1:])), "a long, b long")).collect()
    assert {r.node: r.label for r in labels} == dict.fromkeys(range(200), 0)


def without_repeats(documents):
    """Words that stay of each document (key, text), in the order given."""
    seen, left = set(), {}
    for key, text in documents:
        words, gone = WORD.findall(text or ""), set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        left[key] = [word for at, word in enumerate(words) if at not in gone]
    return left


def test_repeated_passages(docs, texts):
    want = without_repeats(enumerate(texts))
    left = {r.doc_id: r.text for r in substring_dedup.cut_repeats(docs).collect()}
    assert {i: WORD.findall(text or "") for i, text in left.items()} == want
    assert left[0] == texts[0] and left[texts.index(None)] is None


@pytest.mark.parametrize("chunk_words", [substring_dedup.CHUNK_WORDS, 1])
def test_repeated_rows_keep_their_words(odd, monkeypatch, chunk_words):
    """Rows that share doc_id and text are one document, whether one task hashes them together or not."""
    monkeypatch.setattr(substring_dedup, "CHUNK_WORDS", chunk_words)
    rows = odd.unionByName(odd).select("doc_id", "text", F.xxhash64("text").alias("tag"))
    key = lambda r: (-1 if r.doc_id is None else r.doc_id, r.tag)
    documents = {key(r): r.text for r in rows.collect()}
    want = without_repeats(sorted(documents.items()))
    left = substring_dedup.cut_repeats(rows).collect()
    assert len(left) == 2 * odd.count()
    assert all(WORD.findall(r.text or "") == want[key(r)] for r in left)


def measures(text):
    words, places, covered = WORD.findall(text or ""), defaultdict(list), set()
    for at in range(len(words) - 4):
        places[tuple(words[at:at + 5])].append(at)
    for found in places.values():
        if len(found) > 1:
            covered.update(at + k for at in found for k in range(5))
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_quality_measures(docs, texts):
    found = quality_rules.measure(docs.select("doc_id", "text", "lang")).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found} == {
        i: measures(text) for i, text in enumerate(texts)}


def test_binomial_tail_is_exact(spark):
    from math import comb
    cases = [(k, n) for n in (1, 15, 40, 400) for k in (0, 1, 3, 9) if k <= n]
    rows = spark.createDataFrame(cases, "k long, n long").withColumn(
        "p", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.05)).collect()
    for r in rows:
        exact = sum(comb(r.n, i) * 0.05 ** i * 0.95 ** (r.n - i) for i in range(r.k + 1))
        assert r.p == pytest.approx(exact if r.k < r.n * 0.05 else 1.0, rel=1e-9)


def test_each_document_is_measured_once(spark, monkeypatch):
    measured = []
    measure = quality_rules.measure
    monkeypatch.setattr(quality_rules, "measure", lambda docs: measured.append(docs) or measure(docs))
    docs = spark.createDataFrame([(1, "en", "one two three four five six seven eight nine ten eleven"), (2, "en", "short")],
                                 "doc_id long, lang string, text string")
    kept = quality_rules.keep_good(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int"))
    assert [r.doc_id for r in kept.collect()] == [1] and kept.columns == docs.columns
    assert len(measured) == 1


def test_rules_reject_junk_and_keep_good_documents(spark):
    """Made-up rows: 12,000 ordinary texts and 300 full of bars, all labelled."""
    rows = spark.range(12_300).select(
        F.col("id").alias("doc_id"), F.lit("en").alias("lang"), (F.col("id") < 12_000).cast("int").alias("quality"),
        F.array_join(F.transform(F.sequence(F.lit(1), F.lit(30)), lambda i: F.concat(
            F.conv(F.pmod(F.xxhash64("id", i), F.lit(99_999)).cast("string"), 10, 26),
            F.when(F.col("id") >= 12_000, " |").otherwise(""))), " ").alias("text")).cache()
    kept = quality_rules.keep_good(rows.drop("quality"), rows.select("doc_id", "quality"))
    assert kept.filter("doc_id >= 12000").count() == 0
    assert kept.count() >= 12_000 * (1 - quality_rules.MAX_FALSE_REJECTION)


def test_few_labels_are_enough_and_the_bound_is_exact(spark):
    """Made-up measures: good documents with few symbols, bad ones with more, in groups of different size."""
    from math import comb
    rng = random.Random(6)
    rows = []
    for lang, good, wrong in (("a", 400, 0), ("b", 120, 0), ("c", 900, 40), ("d", 900, 4)):
        for i in range(good + 60):
            # Some good documents look bad; whether the rules act must depend on how many.
            symbols = rng.randint(0, 3) if wrong <= i < good else rng.randint(30, 60)
            rows.append((len(rows), lang, int(i < good), symbols))
    table = spark.createDataFrame(rows, "doc_id long, lang string, quality int, n_symbols long").selectExpr(
        "*", "100L word_chars", "20L n_words", "0L n_capitals", "0L n_marks", "false base_failed")
    cutoffs = {r.stratum: r.cutoffs for r in quality_rules.certified_cutoffs(table, table.select("doc_id", "quality")).collect()}
    for lang in "abcd":
        certifying = [r for r in rows if r[1] == lang and r[2] and zlib.crc32(str(r[0]).encode()) % quality_rules.PROPOSING]
        n = len(certifying)
        if lang in cutoffs:
            assert cutoffs[lang][1:] == [None] * 3  # no rule without bad documents
            k = sum(cutoffs[lang][0] is not None and r[3] / 100 > cutoffs[lang][0] for r in certifying)
            rate = quality_rules.MAX_FALSE_REJECTION
            assert sum(comb(n, i) * rate ** i * (1 - rate) ** (n - i) for i in range(k + 1)) <= quality_rules.RISK / 4
    assert 0.03 < cutoffs["a"][0] < 0.3 and "b" not in cutoffs
    verdicts = quality_rules.judge(table, quality_rules.certified_cutoffs(table, table.select("doc_id", "quality")))
    assert verdicts.filter("lang = 'a' and kept = (quality = 0)").count() == 0


def test_packing_places_every_word_once(odd):
    rows = packing.pack_documents(odd, (16, 64, 256)).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: (r.position, r.n_words)):
            assert r.position == at
            at += r.n_words
        assert pieces[0].sequence_words == min(x for x in (16, 64, 256) if x >= at)
    packed, want = Counter(), Counter()
    for r in rows:
        packed[r.doc_id] += r.n_words
    for r in odd.collect():
        want[r.doc_id] += len(WORD.findall(r.text or ""))
    assert packed == want
    assert packing.pack_documents(odd.limit(0)).count() == 0


def test_openings_cost_least_and_items_fit_tightest():
    """Against a plain search through all open sequences and all ways to fill a new one."""
    rng = random.Random(1)
    for _ in range(60):
        sizes = sorted(rng.choices([0, 1, 5, 9, 17, 30, 60, 64], k=rng.randint(0, 40)), reverse=True)
        numbers, room = [], []
        for at, size in enumerate(sizes):
            fitting = [(left, n) for n, left in enumerate(room) if left >= size]
            if not fitting:
                def price(length):
                    inside = size
                    for later in sizes[at + 1:]:
                        inside += later if later <= length - inside else 0
                    return packing.sequence_cost(length) / max(1, inside), length
                room.append(min((length for length in (16, 32, 64) if length >= size), key=price))
                fitting = [(room[-1], len(room) - 1)]
            left = min(fitting)[0]
            number = packing.best_fit(sizes, (16, 32, 64))[at]
            assert room[number] == left  # one of the tightest
            room[number] -= size
            numbers.append(number)
        assert packing.best_fit(sizes, (16, 32, 64)) == numbers


def test_packed_pieces_carry_their_text(odd):
    rows = packing.pack_documents(odd, (16, 64, 256), with_text=True).collect()
    assert all(len(WORD.findall(r.text)) == r.n_words for r in rows)
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    texts = odd.groupBy("doc_id").agg(F.count("*").alias("n"), F.first("text").alias("text")).filter("n = 1").collect()
    assert texts and all("".join(p.text for p in sorted(pieces[r.doc_id], key=lambda p: p.first_word)) == (r.text or "") for r in texts)


def test_encoding_equals_tiktoken_and_decodes(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    ranks = bpe.read_ranks(path)
    exact, codec = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={}), bpe.Codec(ranks)
    for r in bpe.encode_texts(docs, path).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == exact.encode_ordinary(text)
        assert codec.decode(r.ids).decode() == text


def test_pieces_are_encoded_alike_after_being_forgotten(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    exact, codec = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={}), bpe.Codec(ranks)
    random.seed(8)
    for _ in range(500):
        text = "".join(random.choices("aAbé \n\t\x1c\x85\u3000'sre12½!?的\x00😀", k=random.randint(0, 40)))
        assert codec.encode(text) == exact.encode_ordinary(text)


def test_license_phrases_and_notices(spark):
    """Made-up texts that name, quote or only resemble licences."""
    cases = {
        "Mit License, and the MIT-license": ("mit", "mit", 2, 0, 4),
        "Licensed under CC BY-NC 4.0.": ("", "cc-by-nc", 0, None, None),
        "Permission is hereby granted, free of charge, to any person obtaining a copy": ("", "mit", 0, None, None),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, the software, to deal in the software without restriction": ("", "mit", 0, None, None),
        "Associated files deal without restriction. Permission is hereby granted.": ("", "mit", 0, None, None),
        "Permission was hereby granted, as is.": ("", "", 0, None, None),
        "a license of apache kind": ("", "", 0, None, None),
        None: ("", "", 0, None, None), "": ("", "", 0, None, None)}
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")).collect()
    assert [(r.base_labels, r.labels, r.n_base, r.first_word, r.last_word) for r in sorted(found)] == list(cases.values())
    assert all(0 <= r.score <= 1 for r in found)


def test_classifier_ranks_unseen_documents(spark):
    """Made-up rows: good documents are plain, bad ones shout."""
    random.seed(3)
    texts = [" ".join("".join(random.choices("abcdef", k=5)) for _ in range(40)) for _ in range(600)]
    rows = [(i, text.upper() if i % 4 == 0 else text, int(i % 4 > 0)) for i, text in enumerate(texts)]
    rows += [(-1, None, None), (None, "", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    described = quality_classifier.document_statistics(table)
    model = quality_classifier.fit(described, table.select("doc_id", "quality"))
    scored = quality_classifier.score_documents(described, model).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    unseen = [(r.predicted, int(r.doc_id % 4 > 0)) for r in scored if r.held_out and (r.doc_id or -1) >= 0]
    assert len(unseen) > 50 and sum(a == b for a, b in unseen) >= 0.95 * len(unseen)
    nothing = quality_classifier.fit(described, table.select("doc_id", "quality").limit(0))
    assert {r.score for r in quality_classifier.score_documents(described, nothing).collect()} == {0.5}
