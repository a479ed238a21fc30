"""Repeated passages against brute force, and WARC round trips.  All texts and pages are made up."""

import base64
import gzip
import hashlib
import random
import re

from dealerflow.llm.repeated_passages import remove_repeated_passages
from dealerflow.llm.warc import archived_pages, assemble_captures, parse_records, read_records, write_archives


def without_repeats(docs):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs.items()}
    first = {}
    for i in sorted(words):
        for a in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][a : a + 50]), i)
    out = {}
    for i, w in words.items():
        gone = {k for a in range(len(w) - 49) if first[tuple(w[a : a + 50])] < i for k in range(a, a + 50)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(["the", "of", "é", f"w{rng.randrange(900)}"])
    passages = [[word() for _ in range(n)] for n in (49, 50, 51, 90, 300)]
    docs = {}
    for i in rng.sample(range(1000), 120):
        text = [word() for _ in range(rng.randrange(80))]
        for _ in range(rng.randrange(4)):
            p = rng.choice(passages)
            a = rng.randrange(max(1, len(p) - 50))
            text += p[a : a + rng.choice([49, 50, 60, 300])] + [word() for _ in range(rng.randrange(3))]
        docs[i] = rng.choice([" ", "\n", " \t "]).join(text)
    docs |= {2000: docs[i], 2001: docs[i], 2002: None, 2003: "", 2004: "a " * 500, 2005: "a " * 60, 2006: " ".join(["x"] * 30_000)}
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs.items()] + [(None, docs[2004], "x", 1)], "doc_id long, text string, phrase string, row int")
    rows = remove_repeated_passages(table).collect()
    assert len(rows) == len(docs) + 1
    assert {r.doc_id: tuple(r[1:]) for r in rows if r.doc_id is not None} == without_repeats(docs)
    assert [r.n_removed for r in rows if r.doc_id is None] == [0]
    assert remove_repeated_passages(table.limit(0)).count() == 0


def test_archived_pages(spark, tmp_path):
    html = {1: "<p>é</p>", 2: "<p>é</p>", 3: None, 4: "", 5: "a\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\nx", 6: "y" * 300_000, 7: "<p>é</p>"}
    pages = spark.createDataFrame([(i, f"http://a.b/ {i}\r\nX: y" if i != 4 else None, h, "x") for i, h in html.items()], "page_id long, url string, html string, digest string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: tuple(r[1:]) for r in archived_pages(spark, str(tmp_path), f"{tmp_path}/warc").collect()}
    first = {}
    for i, h in html.items():
        first.setdefault(h or "", i)
    digest = lambda h: base64.b32encode(hashlib.sha1(h.encode()).digest()).decode()
    assert got == {i: (len((h or "").encode()), digest(h or ""), "response" if first[h or ""] == i else "revisit", None if first[h or ""] == i else first[h or ""]) for i, h in html.items()}
    captures = assemble_captures(read_records(spark, f"{tmp_path}/warc")).collect()
    assert {bytes(c.response.payload).decode() for c in captures if c.response.type == "response"} == {h or "" for h in html.values()}
    assert all(c.request.type == "request" and c.metadata.fields["page-id"] for c in captures)
    write_archives(pages.limit(0), f"{tmp_path}/none")
    assert assemble_captures(read_records(spark, f"{tmp_path}/none")).count() == 0


def test_damaged_archives_end_early():
    whole = b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 3\r\n\r\na:b\r\n\r\n"
    assert [b for _, b in parse_records(whole + whole[:-6])] == [b"a:b"]
    packed = gzip.compress(whole) + gzip.compress(whole)
    assert len(list(parse_records(packed))) == 2 and len(list(parse_records(packed[:-12]))) == 1
    assert list(parse_records(b"")) == list(parse_records(b"text")) == []


def test_captures_meet_however_their_records_name_each_other(spark, tmp_path):
    record = lambda kind, name, *others: (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\n" + "".join(
        f"WARC-Concurrent-To: {o}\r\n" for o in others) + "Content-Length: 3\r\n\r\na:b\r\n\r\n").encode()
    parts = [
        record("request", "<q1>"), record("response", "<p1>", "<q1>"), record("metadata", "<m1>", "<p1>"),  # a chain
        record("request", "<q2>"), record("response", "<p2>", "<q2>", "<m2>"), record("metadata", "<m2>"),  # two named by one
        record("request", "<q3>", "<p3>"), record("response", "<p3>"), record("metadata", "<m3>", "<p3>"),
        record("response", "<p4>"), record("metadata", "<m5>", "<lost>"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, parts[::2])))
    (tmp_path / "b.warc").write_bytes(b"".join(parts[1::2]))
    rows = assemble_captures(read_records(spark, str(tmp_path))).collect()
    ids = {tuple(part and part.record for part in (r.response, r.request, r.metadata)) for r in rows}
    assert ids == {("<p1>", "<q1>", "<m1>"), ("<p2>", "<q2>", "<m2>"), ("<p3>", "<q3>", "<m3>"), ("<p4>", None, None), (None, None, "<m5>")}
    assert len(rows) == 5 and {r.capture for r in rows if r.response} == {"<p1>", "<p2>", "<p3>", "<p4>"}
