"""Token ids and decoded texts against the tokenizers library."""

import hashlib
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dealerflow.llm.bpe import BytePairs, encode_documents, round_trips, tokens_and_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
with open(PATH, encoding="utf-8") as file:
    OWN = BytePairs(file.read())
ODD = ["", " ", "It's  a <|endoftext|><|endoftext|> test,\r\n\tno?", "aaaaaaaaaaaaaaaaaaaaaaaa" * 40, "Größe 日本語 🙂🏽 \x00\x85\xa0x \x1c y\u2003 z", "x" * 60_000]


def same(text):
    expected = LIBRARY.encode(text, add_special_tokens=False).ids
    assert OWN.encode(text) == expected
    assert OWN.decode(expected) == LIBRARY.decode(expected, skip_special_tokens=False)


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=40) | st.text(alphabet="the anding<|endoftext|> '1\n", max_size=60))
def test_any_text(text):
    same(text)


def test_partial_tokens_decode_alike():
    ids = OWN.encode("日本🙂")
    for k in range(len(ids)):
        assert OWN.decode(ids[k:]) == LIBRARY.decode(ids[k:], skip_special_tokens=False)


def test_documents(spark):
    for text in ODD:
        same(text)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ODD, None, ODD[2]])] + [(None, "a", "y")], "doc_id long, text string, token_ids string")
    rows = {r.doc_id: r for r in round_trips(docs, PATH).collect()}
    assert len(rows) == len(ODD) + 3
    ids = LIBRARY.encode(ODD[2], add_special_tokens=False).ids
    assert rows[2][1:] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(ODD[2].encode()).hexdigest())
    assert rows[len(ODD)][1:] == rows[0][1:]
    both = tokens_and_texts(docs, PATH).collect()
    assert {r.doc_id: r.text for r in both} == {r.doc_id: r.text or "" for r in docs.collect()}
    assert {r.doc_id: r.token_ids for r in both} == {r.doc_id: r.token_ids for r in encode_documents(docs, PATH).collect()}
    assert round_trips(docs.limit(0), PATH).count() == 0
