"""Token alignment against both libraries' tokens of whole texts.  All texts are made up for these tests."""

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dealerflow.llm import token_alignment
from dealerflow.llm.bpe import byte_symbols
from dealerflow.llm.token_alignment import Aligner, align_documents, with_pair_counts

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="needs the tokenizer files")
FILES = [os.path.join(FOLDER or "", name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    "The quick brown fox", "a\r\nb );\r\n x", "  lead", "trail  ", "trail \n", "x \xa0y", "　漢字 𝔘 é́", "spaces▁marked", "\n\n", "\t x\r",
    "<s> <|endoftext|> </s>", "\x00a b\x1cc \x85d", "don't  it's", "e\r", "😀😀 ‍ x", " ", "ﬁ Å", None, "", "word " * 30_000, "long" * 5_000, "The quick brown fox",
]


def brute_force():
    """Per text: tokens of both as (id, bytes), all links, and the written groups."""
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    byte_of = {c: b for b, c in enumerate(byte_symbols())}
    for text in TEXTS:
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        if not text or not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            yield 0, 0, [], []
            continue
        links, groups, i, j, end_a, end_b, group = [], [], 0, 0, len(a[0][1]), len(b[0][1]), ([a[0][0]], [b[0][0]])
        while True:
            links.append((a[i][0], b[j][0]))
            step_a, step_b = end_a <= end_b, end_b <= end_a
            i, j = i + step_a, j + step_b
            if step_a and step_b:
                groups.append("|".join(",".join(map(str, ids)) for ids in group))
                group = ([], [])
            if i == len(a):
                break
            if step_a:
                end_a += len(a[i][1])
                group[0].append(a[i][0])
            if step_b:
                end_b += len(b[j][1])
                group[1].append(b[j][0])
        yield len(a), len(b), links, groups


@pytest.mark.parametrize("usual_pairs", [1 << 20, 8, 0])
def test_alignment_equals_brute_force(spark, usual_pairs):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row int, pair string").repartition(3)
    got = {r.doc_id: r for r in with_pair_counts(align_documents(docs, *FILES), usual_pairs).collect()}
    expected = list(brute_force())
    documents = Counter(pair for _, _, links, _ in expected for pair in set(links))
    most = Counter()
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    assert len(got) == len(TEXTS)
    for i, (n_a, n_b, links, groups) in enumerate(expected):
        r, written = got[i], ";".join(groups)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (n_a, n_b, len(groups), len(links), written), TEXTS[i]
        assert r.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if groups else "")
        assert r.count_sum == sum(documents[pair] for pair in links)
        assert r.n_best == sum(documents[pair] == most[pair[0]] for pair in links)


def test_no_documents(spark):
    assert with_pair_counts(align_documents(spark.createDataFrame([], "doc_id long, text string"), *FILES)).count() == 0


def new_aligner():
    with open(FILES[0], encoding="utf-8") as first, open(FILES[1], "rb") as second:
        return Aligner(first.read(), second.read())


def test_words_are_encoded_once_whatever_punctuation_follows():
    aligner = new_aligner()
    aligner.align(["a fox, a fox. a fox!\nfox; fox\n"])
    assert [w for w in aligner.place if w.startswith(" fox")] == [" fox"]


def test_words_give_the_tokens_of_whole_texts(monkeypatch):
    monkeypatch.setattr(token_alignment, "KEPT_WORDS", 40)  # so that words are forgotten and learnt again
    parts = [" ", "\n", "\r", "\t", "\xa0", "'s", "'", "the", "é", "e\u0301", ".", ");", "_", "42", "²", "я", "漢", "😀", "का", "…", "=\u0338"]
    texts = ["x".join(("", a + b + c, "")) for a in parts for b in parts for c in parts]
    by_word, whole = new_aligner(), new_aligner()
    assert by_word.by_word
    whole.by_word = False
    for i in range(0, len(texts), 500):
        some = texts[i : i + 500]
        assert by_word.align(some).groups(by_word.written) == whole.align(some).groups(whole.written)
