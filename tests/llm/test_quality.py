import random

from made_up import documents, empty, table

from quarry.llm.quality import fit, good_documents, graded, grades


def rated(n, seed):
    """Invented texts: bad ones hold an insult, poor ones shout, good ones do neither."""
    r, out = random.Random(seed), []
    for i in range(n):
        words, grade = [f"w{r.randrange(200)}" for _ in range(r.randint(5, 200))], r.choice([0, 1, 2, 2, 2])
        if grade == 0:
            words[r.randrange(len(words))] = r.choice(["scoundrel", "Rascal", "knave"])
        out.append((i, ("!!! " if grade == 1 else " ").join(words), grade))
    return out


def test_grades_texts_it_has_not_seen(spark):
    rows = rated(900, 1)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(g > 1), int(g == 0)) for i, _, g in rows if i < 500], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in graded(docs, fit(docs, grades(labels), 3), top=2).collect()}
    unseen = [(g, found[i]) for i, _, g in rows if i >= 500]
    assert sum((g == 2) == (r.p_top >= 0.5) for g, r in unseen) > 0.97 * len(unseen)
    assert sum(abs(g - r.expected_grade) < 0.5 for g, r in unseen) > 0.95 * len(unseen)
    kept = {r.doc_id for r in good_documents(docs, labels).collect()}
    assert kept == {i for i, r in found.items() if r.p_top >= 0.5}


def test_odd_rows_and_missing_labels(spark):
    docs = table(spark, documents())
    none = spark.createDataFrame([(1, None, None), (None, 1, 0), (999_999, 1, 0)], "doc_id long, quality int, toxic int")
    found = graded(docs, fit(docs, grades(none), 3), top=2).collect()
    assert len(found) == docs.count() and {round(r.expected_grade, 6) for r in found} == {1.0}
    assert graded(empty(spark), fit(empty(spark), grades(none), 3), top=2).count() == 0
