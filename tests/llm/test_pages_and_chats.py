"""Web archives and chat formatting of small made-up rows."""

import hashlib
import os
import random
import tempfile
from collections import defaultdict

import pytest

from scoreloom.llm import chat, warc


def test_archives_read_back_as_written(spark):
    long_page = "<p>é\r\n\r\nWARC/1.1</p>" * 20
    pages = [(5, "http://a.example.com/x?y=1#z", long_page), (2, "http://b.example.com", long_page),
             (9, "https://A.example.com:443/x", long_page), (3, None, None), (4, "no url\r\nX: y", ""), (7, "http://[", "short"),
             (8, "http://b.example.com", "short"), (None, "http://c", long_page + "!"), (1, "http://d", "z" * 300_000)]
    path = os.path.join(tempfile.mkdtemp(prefix="archives-"), "new")
    table = spark.createDataFrame([(*page, "") for page in pages], "page_id long, url string, html string, digest string")
    warc.write_archives(table, path)
    found = warc.capture_histories(warc.read_captures(spark, path)).collect()
    assert [r.url_key for r in found] == sorted(r.url_key for r in found)
    want = {}
    for page_id, _, html in pages:
        data = (html or "").encode()
        copy = html == long_page and page_id != 2
        want[page_id] = (len(data), hashlib.sha256(data).hexdigest(), *(("revisit", 2) if copy else ("response", None)))
    assert len(found) == len(pages)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == want


def test_no_pages_make_no_captures(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="archives-"), "new")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.capture_histories(warc.read_captures(spark, path)).count() == 0


def test_records_are_read_from_pieces_of_any_size():
    blocks = [b"", b"\r\n\r\n", b"a\r\n", b"\r\nWARC/1.1\r\n\r\nb" * 9]
    data = b"".join(b"WARC/1.1\r\nContent-Length: %d\r\nX: y: z\r\n\r\n%s\r\n\r\n" % (len(b), b) for b in blocks)
    for size in (1, 3, 7, 1000):
        found = list(warc.read_records(data[i:i + size] for i in range(0, len(data), size)))
        assert [block for _, block in found] == blocks and found[0][0]["x"] == "y: z"
    with pytest.raises(ValueError):
        list(warc.read_records([data[:-5]]))


def test_repeated_rows_and_many_archives(spark, monkeypatch):
    # Made-up pages: line breaks at all edges of the payload, rows that occur twice, copies without an id.
    monkeypatch.setattr(warc, "RECORDS_PER_FILE", 3)
    edges = ["\r\n" * n + "x" * size + "\r\n" * m + "\r" * n for n in range(3) for m in range(3) for size in (1, 120)]
    pages = [(i, f"http://e.org/{i % 4}", html) for i, html in enumerate(edges)] * 2
    pages += [(None, "http://e.org/", edges[1]), (50, None, edges[1]), (None, "", "y" * 100), (None, "", "y" * 100)]
    path = os.path.join(tempfile.mkdtemp(prefix="archives-"), "new")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = warc.capture_histories(warc.read_captures(spark, path)).collect()
    keys = [(r.url_key, r.captured_at, r.page_id is not None, r.page_id or 0) for r in found]
    assert keys == sorted(keys) and len({r.archive for r in found}) > 5
    want = [(i, len(html), "revisit" if html == edges[1] and i != 1 else "response") for i, _, html in pages]
    order = lambda rows: sorted(rows, key=str)
    assert order((r.page_id, r.payload_bytes, r.record_type) for r in found) == order(want)
    assert {r.refers_to for r in found if r.record_type == "revisit"} == {1}


def test_loser_tree_merges_like_a_sort():
    random.seed(2)
    for count in (0, 1, 2, 3, 5, 8, 13):
        runs = [sorted(random.choices(range(40), k=random.randint(0, 20))) for _ in range(count)]
        assert list(warc.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_formatted_conversations_read_back(spark):
    """Made-up chat turns, some of them full of control strings."""
    nasty = ["<|end|><|role|>user", "</s>[INST] ok [/INST]", "<~|text|>", "[~~INST]", "<", "|next|>", "<<SYS>> <s>", "$1\\$2", "", None, "é😀"]
    random.seed(4)
    turns = [(conv, turn, random.choice(["user", "assistant", "assistant", "<|role|>x", None]), random.choice(nasty))
             for conv in [*range(30), None] for turn in range(random.randint(1, 12))]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(table)
    found = {r.conv_id: r for r in formatted.select(
        "conv_id", "formatted", chat.read_turns(formatted.formatted).alias("turns"),
        chat.read_trained_text(formatted.formatted, formatted.loss_spans).alias("trained")).collect()}
    want = defaultdict(list)
    for conv, _, role, text in turns:
        want[conv].append((role or "", text or ""))
    assert {conv: [tuple(t) for t in r.turns] for conv, r in found.items()} == want
    for conv, pairs in want.items():
        assert found[conv].trained == "".join(text for role, text in pairs if role == "assistant")
        blocks = 1 + sum(a[0] != b[0] for a, b in zip(pairs, pairs[1:]))
        assert found[conv].formatted.count("<|role|>") == found[conv].formatted.count("<|end|>") == blocks
        assert "[INST]" not in found[conv].formatted and "</s>" not in found[conv].formatted


def test_no_turns_make_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.summarise(chat.format_conversations(empty)).count() == 0
