"""Word hashes of Arrow columns against Python's own splitting."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dealerflow.llm.words import slices, words_of

TEXT = st.lists(st.none() | st.text(alphabet="abAB é\t\n\r\x0b\x0c\x1c\xa0|", max_size=30), max_size=6)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@settings(max_examples=300, deadline=None)
@given(TEXT, st.integers(1, 6), st.randoms())
def test_words_runs_and_joined_texts(texts, n, rng):
    w = words_of(pa.array(texts, pa.string()))
    expected = [split(t) for t in texts]
    flat = [x for t in expected for x in t]
    assert np.diff(w.first).tolist() == [len(t) for t in expected]
    assert [w.data[a:b].tobytes().decode() for a, b in zip(w.start, w.end)] == flat
    assert len(set(w.hashes.tolist())) == len(set(flat))
    hashes, at = w.runs(n)
    runs = [tuple(t[i : i + n]) for t in expected for i in range(len(t) - n + 1)]
    assert [tuple(flat[i : i + n]) for i in at] == runs
    assert len({*zip(hashes.tolist(), runs)}) == len(set(runs)) == len(set(hashes.tolist()))
    keep = np.array([rng.random() < 0.6 for _ in flat], bool)
    kept = iter(keep)
    assert w.joined(keep) == [" ".join(x for x in t if next(kept)).encode() for t in expected]


def test_case_folding_touches_only_ascii_letters():
    a, b = (words_of(pa.array([t]), fold_case=True).hashes for t in ("ABC É", "abc é"))
    assert a[0] == b[0] and a[1] != b[1]


def test_slices_cover_all_rows_once():
    batch = pa.record_batch({"text": ["a" * 10, None, "", "b" * 100, "c" * 5, "d"]})
    parts = list(slices(batch, limit=12))
    assert pa.Table.from_batches(parts).column("text").to_pylist() == batch.column("text").to_pylist()
    assert max(sum(len(t or "") for t in p.column("text").to_pylist()) for p in parts if len(p) > 1) <= 12
