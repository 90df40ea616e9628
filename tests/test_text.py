"""Sentence splitting, word counts and passage packing."""

import re

from pyspark.sql import functions as F

from quarry.functions.text import is_blank_strict, is_blank_unicode, strict_trim
from quarry.operators import chunking

# Texts below are made up for the tests.


def split(spark, texts):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, body string")
    rows = chunking.split_sentences(df).collect()
    out = {str(i): [] for i in range(len(texts))}
    for r in sorted(rows, key=lambda r: (r.id, r.sentence_no)):
        out[r.id].append(r.sentence)
    return [out[str(i)] for i in range(len(texts))]


def pack(spark, texts, max_words=300):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, body string")
    rows = chunking.passages(df, max_words=max_words).collect()
    out = {str(i): [] for i in range(len(texts))}
    for r in sorted(rows, key=lambda r: (r.id, r.chunk_no)):
        out[r.id].append((r.passage, r.words))
    return [out[str(i)] for i in range(len(texts))]


def test_null_and_blank_give_no_passages(spark):
    assert pack(spark, [None, "", "   ", "\t\n\x1f"]) == [[], [], [], []]


def test_short_text_is_one_passage(spark):
    one = "This is a short sentence."
    three = "First sentence. Second sentence. Third sentence."
    assert [p for p, _ in pack(spark, [one])[0]] == [one]
    assert [p for p, _ in pack(spark, [three])[0]] == [three]


def test_long_text_splits_under_limit(spark):
    text = " ".join(f"Remark {i} on the harbour was written down by its keeper." for i in range(90))
    got = pack(spark, [text])[0]
    assert len(got) == 4 and " ".join(p for p, _ in got) == text
    for passage, words in got:
        assert len(passage.split()) == words <= 300 and passage.endswith("keeper.")


def test_mixed_enders_kept(spark):
    text = "Is it late? Run! The tide turns... Nobody waits."
    assert split(spark, [text])[0] == ["Is it late?", "Run!", "The tide turns...", "Nobody waits."]
    assert [p for p, _ in pack(spark, [text])[0]] == [text]


def test_loose_periods(spark):
    text = " ".join("Boat " + " ".join(f"b{i}_{k}" for k in range(6)) + " ." for i in range(60))
    got = pack(spark, [text])[0]
    assert [w for _, w in got] == [296, 184]


def test_special_characters(spark):
    text = "Costs ~10% (or £5 + tax) = fine; a_b|c\\d <e> {f}! Then 2 > 1 & so on."
    assert split(spark, [text])[0] == ["Costs ~10% (or £5 + tax) = fine; a_b|c\\d <e> {f}!", "Then 2 > 1 & so on."]


def test_separator_characters_stay_in_their_sentence(spark):
    # Made-up text with control characters that splitting must not trip over.
    text = "One\u001etwo. Three\u001em four!\u001eFive\u001e\u001ee six.\u001e"
    assert split(spark, [text])[0] == ["One\u001etwo.", "Three\u001em four!", "Five\u001e\u001ee six."]


def test_over_long_sentence_stands_alone(spark):
    text = " ".join(f"w{i}" for i in range(400)) + ". Short tail here."
    got = pack(spark, [text])[0]
    assert got[0][1] == 400 and got[0][0].endswith(".")
    assert got[1] == ("Short tail here.", 3)


def test_paragraphs(spark):
    text = "\n\n".join(f"Paragraph {p} starts here. It has a second sentence! And a question?" for p in range(4))
    for passage, words in pack(spark, [text])[0]:
        assert words <= 300 and passage[-1] in ".!?"


def test_period_rules(spark):
    got = split(spark, ["See Fig. 3 and e.g. the list. A.B stays. Next “Quoted” one. done"])[0]
    assert got == ["See Fig. 3 and e.g. the list.", "A.B stays.", "Next “Quoted” one. done"]
    assert split(spark, ["line one\nline two. Two Three"])[0] == ["line one\nline two.", "Two ", "Three"]


def test_sentences_rejoin_to_body(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/crawl_docs.parquet").where("id is not null and body is not null").limit(40)
    rows = chunking.split_sentences(docs).groupBy("id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("sentence_no", "sentence"))),
                                 lambda x: x["sentence"]), "").alias("joined"))
    bodies = {r.id: r.body for r in docs.select("id", "body").collect()}
    squeeze = lambda s: re.sub(r"[\x00-\x20]+", "", s)
    for r in rows.collect():
        assert squeeze(r.joined) == squeeze(bodies[r.id])


def greedy(sentences, limit=300):
    out, cur, n = [], [], 0
    for s in sentences:
        w = len(re.split(r"[ \t\n\x0b\f\r]+", s))
        if n and n + w > limit:
            out.append((" ".join(cur), n))
            cur, n = [], 0
        cur.append(s)
        n += w
    if n:
        out.append((" ".join(cur), n))
    return out


def test_packing_matches_plain_python(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/crawl_docs.parquet").where("id is not null").dropDuplicates(["id"])
    sents = chunking.split_sentences(docs).collect()
    by_doc = {}
    for r in sorted(sents, key=lambda r: (r.id, r.sentence_no)):
        by_doc.setdefault(r.id, []).append(r.sentence)
    got = {}
    for r in sorted(chunking.passages(docs).collect(), key=lambda r: (r.id, r.chunk_no)):
        got.setdefault(r.id, []).append((r.passage, r.words))
    for doc_id, ss in by_doc.items():
        assert got.get(doc_id, []) == greedy(ss)


def test_blank_rules(spark):
    values = [None, "", " \t\n", "\x1f", " ", "\u0085", "　", " x "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(is_blank_strict(F.col("v")).alias("s"), is_blank_unicode(F.col("v")).alias("u"),
                    strict_trim(F.col("v")).alias("t")).collect()
    assert [r.s for r in got] == [True, True, True, True, False, False, False, False]
    assert [r.u for r in got] == [True, True, True, True, False, False, True, False]
    assert got[-1].t == "x"


def test_word_count_ignores_unicode_spaces(spark):
    df = spark.createDataFrame([("1", "a b c\td . e")], "id string, body string")
    sent = chunking.split_sentences(df)
    assert [r.words for r in chunking.word_counts(sent).collect()] == [5]


def test_a_text_is_split_once_however_its_pieces_are_listed(spark, tmp_path, capsys):
    spark.createDataFrame([("a", "One. Two.")], "id string, body string").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    for rows in (chunking.split_sentences(docs), chunking.passages(docs)):
        assert rows.count() == (2 if "sentence" in rows.columns else 1)
        capsys.readouterr()
        rows.explain()
        assert capsys.readouterr().out.count("regexp_replace(") == 1
