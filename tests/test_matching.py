import random

import pytest

from quarry.operators import matching


@pytest.mark.parametrize("sent", [0, 1 << 20])
def test_finds_every_document_that_contains_a_pattern(spark, monkeypatch, sent):
    monkeypatch.setattr(matching, "BROADCAST_BYTES", sent)
    r = random.Random(5)
    say = lambda k: " ".join(r.choices(["a", "ab", "Ab", "b\n", "", "cab", "é", "abc"], k=k))
    docs = [(i, say(r.randint(0, 40))) for i in range(80)] + [(80, None), (81, "")]
    patterns = [(i, r.choice(docs[:80])[1][r.randint(0, 9) :][: r.randint(1, 30)]) for i in range(60)]
    patterns += [(60, None), (61, ""), (62, "a"), (62, "cab ab"), (63, "no such words here"), (64, " "), (65, "%a_ b c")]
    found = matching.contains_any(spark.createDataFrame(docs, "doc long, body string"), "doc", "body",
                                  spark.createDataFrame(patterns, "item long, said string"), "item", "said")
    expected = {(d, p) for d, text in docs for p, said in patterns if text and said and said in text}
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert len({p for _, p in expected}) > 30


def test_empty_tables(spark):
    none = spark.createDataFrame([], "id long, text string")
    some = spark.createDataFrame([(1, "one two three four")], "id long, text string")
    for docs, patterns in [(none, some), (some, none), (none, none)]:
        assert matching.contains_any(docs, "id", "text", patterns, "id", "text").count() == 0
