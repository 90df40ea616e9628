from collections import Counter, defaultdict
import math

from made_up import documents, empty, low, table, tokens
from pyspark.sql import functions as F
import pytest

from quarry.llm.context_tree import DEPTH, EDGE, text_scores


def kt(zeros, ones):
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)


def tree_scores(learned, texts):
    """Context-tree weighting written out node by node."""
    counts, longer = defaultdict(lambda: [0, 0]), defaultdict(set)

    def steps(text):
        data = bytes([EDGE] * DEPTH) + (text or "").encode() + bytes([EDGE])
        for at in range(DEPTH, len(data)):
            for k in range(8):
                yield data[at - DEPTH : at], (k, data[at] >> (8 - k)), data[at] >> (7 - k) & 1

    for text in learned:
        for context, prefix, bit in steps(text):
            for depth in range(DEPTH + 1):
                counts[context[DEPTH - depth :], prefix][bit] += 1
                if depth:
                    longer[context[DEPTH - depth + 1 :], prefix].add((context[DEPTH - depth :], prefix))
    whole, below = {}, {}
    for node in sorted(counts, key=lambda n: -len(n[0])):
        own = kt(*counts[node])
        below[node] = sum(whole[n] for n in longer[node])
        top = max(own, below[node])
        whole[node] = own if len(node[0]) == DEPTH else top + math.log(math.exp(own - top) + math.exp(below[node] - top)) - math.log(2)

    def chance(context, prefix, bit):
        mix = None
        for depth in range(DEPTH, -1, -1):
            node = context[DEPTH - depth :], prefix
            if node in counts:
                estimate = (counts[node][bit] + 0.5) / (sum(counts[node]) + 1)
                share = 1 / (1 + math.exp(min(700, below[node] - kt(*counts[node]))))
                mix = estimate if mix is None else share * estimate + (1 - share) * mix
        return 0.5 if mix is None else mix

    return [sum(math.log10(chance(*step)) for step in steps(text)) for text in texts]


def test_equals_plain_models(spark):
    rows = [(i, (text or "")[:300] if text is not None else None, s) for i, text, s in documents(n=25)]
    learned = [text for i, text, _ in rows if i % 4]
    says = lambda text: [*tokens(low(text)), None]
    seen = Counter(w for text in learned for w in says(text))
    total = sum(seen.values())
    found = {r.doc_id: r for r in text_scores(table(spark, rows), F.col("doc_id") % 4 != 0).collect()}
    for (i, text, _), score in zip(rows, tree_scores(learned, [text for _, text, _ in rows]), strict=True):
        r, words = found[i], says(text)
        assert (r.learned, r.n_tokens, r.n_known, r.train_tokens) == (i % 4 != 0, len(words), sum(w in seen for w in words), total)
        assert r.word_score == pytest.approx(sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in words))
        assert r.score == pytest.approx(score, rel=1e-4)


def test_nothing_learned_and_empty_table(spark):
    found = text_scores(table(spark, [(1, "ab", None), (2, None, None)]), F.lit(None).cast("boolean")).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in found] == [(2, 0, 0), (1, 0, 0)]
    assert [r.score for r in found] == pytest.approx([24 * math.log10(0.5), 8 * math.log10(0.5)], rel=1e-4)
    assert text_scores(empty(spark), F.lit(True)).count() == 0
