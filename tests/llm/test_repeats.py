from made_up import documents, empty, table, tokens
import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import repeats
from quarry.llm.passages import without_repeated_passages
from quarry.llm.strings import without_repeated_strings


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_removes_passages_of_earlier_documents(spark, seed):
    rows, n = documents(seed), 13
    first = {}
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        words = tokens(text)
        for k in range(len(words) - n + 1):
            first.setdefault(tuple(words[k : k + n]), i)
    expected = []
    for i, text, _ in rows:
        words = tokens(text)
        gone = {k + j for k in range(len(words) - n + 1) if first[tuple(words[k : k + n])] < i for j in range(n)}
        expected.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    found = without_repeated_passages(table(spark, rows)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in found) == sorted(expected)
    assert sum(r.n_removed for r in found) > 500


@pytest.mark.parametrize(("seed", "n"), [(1, 100), (2, 100), (3, 30)])
def test_removes_strings_that_start_earlier(spark, seed, n):
    rows, seen, expected = documents(seed), set(), []
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - n + 1):
            if data[k : k + n] in seen:
                gone.update(range(k, k + n))
            seen.add(data[k : k + n])
        runs = sum(k - 1 not in gone for k in gone)
        expected.append((i, len(data), len(gone), runs, bytes(b for k, b in enumerate(data) if k not in gone)))
    found = without_repeated_strings(table(spark, rows), n).collect()
    assert sorted((r.doc_id, r.n_bytes, sum(s["last"] - s["first"] for s in r.spans), len(r.spans), bytes(r.kept)) for r in found) == expected


@pytest.mark.parametrize("windows", [40, 500_000])
def test_one_core_in_many_contexts(spark, windows):
    """A phrase inside ever different texts: its windows are compared in parts, and only true repeats go."""
    r, n = np.random.default_rng(4), 100
    phrase = bytes(r.integers(97, 123, 60, dtype=np.uint8)).decode()
    say = lambda k: bytes(r.integers(97, 123, k, dtype=np.uint8)).decode()
    rows = [(k, say(70) + phrase + say(70), "a") for k in range(150)]
    rows += [(1_000 + k, say(20) + rows[k][1][30 : 150 + k] + say(20), "a") for k in range(40)]
    found = {r.doc_id: bytes(r.kept).decode() for r in without_repeated_strings(table(spark, rows), n, windows).collect()}
    assert all(found[k] == text for k, text, _ in rows[:150])
    assert all(len(found[k]) <= 40 for k, _, _ in rows[150:])


def test_rows_without_id_and_empty_tables(spark):
    text = " ".join(f"word{k}" for k in range(40))
    docs = spark.createDataFrame([(None, text), (None, text), (1, text), (2, text), (2, text)], "doc_id long, text string")
    assert sorted(r.n_removed for r in without_repeated_passages(docs).collect()) == [0, 0, 0, 40, 40]
    assert sorted(len(r.kept) for r in without_repeated_strings(docs).where("doc_id is null or doc_id = 1").collect()) == [len(text)] * 3
    assert without_repeated_passages(empty(spark)).count() == without_repeated_strings(empty(spark)).count() == 0


def test_large_buckets_are_compared_in_parts(monkeypatch):
    r = np.random.default_rng(4)
    texts = np.concatenate([r.integers(0, 3, 400), np.tile(r.integers(0, 9, 40), 10)]).astype(np.uint64)
    rows = np.arange(0, len(texts) + 1, 50)
    core, start, count, codes = repeats.paths(texts, rows, window=9, core=3)
    doc = np.searchsorted(rows, start, "right") - 1
    table = pa.Table.from_batches([repeats.packed(core, doc, start - rows[doc], count, codes, 1)])
    whole = [sorted(zip(*(x.tolist() for x in repeats.repeated(table, 9, within)), strict=True)) for within in (False, True)]
    monkeypatch.setattr(repeats, "TOGETHER", 20)
    parts = [sorted(zip(*(x.tolist() for x in repeats.repeated(table, 9, within)), strict=True)) for within in (False, True)]
    assert parts == whole and len(whole[0]) > 5


@pytest.mark.parametrize("bit", [0, 20, 39, 40, 50, 63])
def test_windows_whose_hashes_differ_in_one_bit_are_different(bit):
    core, one = np.full(3, 5, np.uint64), np.ones(3, np.int64)
    codes = np.array([77, 77 ^ 1 << bit, 77], np.uint64)
    batches = [repeats.packed(core[k:k + 1], np.array([k]), one[:1], one[:1], codes[k:k + 1], 1) for k in range(3)]
    doc, first, last = repeats.repeated(pa.Table.from_batches(batches), 9, within=False)
    assert (doc.tolist(), first.tolist(), last.tolist()) == ([2], [1], [10])
