import random

from made_up import documents, empty, plain_words, table

from quarry.llm.decontamination import benchmark_hits, decontaminated


def hits(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        item = plain_words(item)
        n = min(10, len(item))
        for a in range(len(item) - n + 1) if n else ():
            for b in range(len(words) - n + 1):
                if words[b : b + n] == item[a : a + n]:
                    hit.update(range(b, b + n))
                    found.add("" if item_id is None else str(item_id))
    return len(words), len(hit), sorted(found)


def test_finds_exact_passages(spark):
    r, rows = random.Random(3), documents(seed=3)
    items = [(1, None), (2, "..."), (3, "one TWO"), (4, "loop loop loop loop loop loop loop loop loop loop loop"), (None, "x")]
    for k in range(12):
        words = plain_words(r.choice(rows)[1]) or ["none"]
        a = r.randrange(len(words))
        items.append((10 + k % 9, "; ".join(words[a : a + r.randint(3, 40)]).upper()))
    benchmark = spark.createDataFrame([(*item, "own") for item in items], "item_id long, text string, words string")
    found = benchmark_hits(table(spark, [*rows, rows[0]]), benchmark).collect()
    expected = sorted((i, *hits(text, items)) for i, text, _ in [*rows, rows[0]])
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.items) for r in found) == expected
    clean = {i for i, _, n_hit, _ in expected if not n_hit}
    left = decontaminated(table(spark, rows), benchmark)
    assert {r.doc_id for r in left.collect()} == clean and left.columns[-1] == "Kept"


def test_finds_rare_words_close_together(spark):
    item = "alpha the beta the gamma the the the the the the"
    texts = ["gamma x alpha y beta", "gamma " + "x " * 40 + "alpha beta", "alpha beta", "the " * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = benchmark_hits(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_hit, r.near_items) for r in found] == [(0, ["7"]), (0, []), (0, []), (0, [])]


def test_rare_words_may_stand_as_far_apart_as_in_the_item(spark):
    fill = "the " * 40
    items = [(1, f"alpha {fill} beta {fill} gamma"), (2, "delta unheard epsilon unsaid zeta"), (3, "the unheard unsaid")]
    texts = [items[0][1], f"alpha {fill} beta {fill} x y gamma", f"alpha {fill} beta {fill} {fill} gamma", "delta epsilon other zeta", "delta epsilon"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")).orderBy("doc_id").collect()
    assert [r.near_items for r in found] == [["1"], ["1"], [], ["2"], []]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_hits(empty(spark), none).count() == 0
    assert [r.n_hit for r in benchmark_hits(table(spark, [(1, "a b", "a")]), none).collect()] == [0]
