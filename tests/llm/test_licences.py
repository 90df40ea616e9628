from made_up import documents, empty, plain_words, table

from quarry.llm.licences import TEMPLATES, TEXTS, Template, licence_notices


def test_finds_every_key_phrase(spark):
    texts = [
        "Released under the MIT License.", "mit\nLICENSE mit license", "GNU General  Public-License; see the gnu lesser general public license",
        "cc by", "CC BY-NC 4.0", "omit license", "apache", "license apache license", " ".join(t.notice for t in TEMPLATES), "a gnu general public"]
    rows = [*documents(), *((30_000 + k, text, None) for k, text in enumerate(texts))]
    found = {r.doc_id: r for r in licence_notices(table(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        words = plain_words(text)
        expected = {(t.label, t.phrase, k) for t in TEMPLATES for k in range(len(words)) if words[k : k + len(t.phrase.split())] == t.phrase.split()}
        assert found[i].n_words == len(words)
        assert {(h["label"], h["phrase"], h["word"]) for h in found[i].hits} == expected
        assert all(0 < h["score"] <= 1 for h in found[i].hits)
    assert max(h["score"] for h in found[30_000].hits) == 1 > max(h["score"] for h in found[30_001].hits)


def test_finds_whole_licences_with_edited_lines(spark):
    mit, bsd, zlib = (t.notice for t in TEXTS)
    edited = "Copyright (c) someone\n" + mit.replace("including without limitation the rights to use, copy, modify, merge,", "with the right to use,").replace(
        "The above copyright", "Please keep this line, which somebody has added.\nThe above copyright")
    cut = mit[: mit.index("THE SOFTWARE IS")]
    rows = [(k, text, None) for k, text in enumerate([mit, edited, cut, "some words ahead " * 50 + zlib + bsd, "free of charge to any person " * 3])]
    found = {r.doc_id: {h["label"]: h["score"] for h in r.hits if h["phrase"] in {t.phrase for t in TEXTS}}
             for r in licence_notices(table(spark, rows)).collect()}
    assert found[0]["mit"] > 0.999 > found[1]["mit"] > 0.6
    assert found[2] == found[4] == {} and set(found[3]) == {"bsd-3-clause", "zlib"}


def test_more_templates_change_nothing_for_the_others(spark):
    own = tuple(Template(f"own-{k}", f"licence number {k}", f"This is under licence number {k} of our house") for k in range(300))
    rows = [(1, "mit license, and licence number 17", None), (2, None, None)]
    hits = {r.doc_id: {(h["label"], h["word"]) for h in r.hits} for r in licence_notices(table(spark, rows), TEMPLATES + own).collect()}
    assert hits == {1: {("mit", 0), ("own-17", 3)}, 2: set()}


def test_empty_table(spark):
    assert licence_notices(empty(spark)).count() == 0
