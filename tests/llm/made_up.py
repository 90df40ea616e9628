"""Documents made up for the tests, odd ones among them, and plain ways to split them into words."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def low(text):
    return (text or "").translate(str.maketrans(UPPER, LOWER))


def tokens(text):
    """Runs without white space."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    """Lower-cased runs of letters, digits and characters beyond ASCII."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(text))


def documents(seed=1, n=60):
    """Rows (doc_id, text, source): fresh texts, copies, edited copies and texts that share a passage."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choices("abcdeéøß語", k=r.randint(1, 7))) for _ in range(300)]
    say = lambda k: r.choices(vocabulary, k=k)
    passage, out = say(60), []
    for i in range(n):
        kind = r.random()
        if out and kind < 0.2:
            text = r.choice(out)[1]
        elif out and kind < 0.5:
            text = (r.choice(out)[1] or "").split(" ")
            for _ in range(r.randint(1, max(1, len(text) // 25))):
                text[r.randrange(len(text))] = r.choice(vocabulary).upper()
            text = " ".join(text)
        elif kind < 0.65:
            a = r.randint(0, 30)
            text = " ".join(say(r.randint(0, 40)) + passage[a : a + r.randint(10, 60)] + say(r.randint(0, 40)))
        else:
            text = r.choice([" ", "\n", "\t "]).join(say(r.randint(1, 150)))
        out.append((i * 3 % n * 10 + i % 3, text, r.choice(["a", "b", "B", "é", None])))
    odd = [None, "", " \t\n", "x", "one two", "loop " * 200, "z" * 5000, "\x00\x1f odd\x0bspace\x85 end", "ab" * 300]
    return out + [(10_000 + k, text, None if k % 2 else "a") for k, text in enumerate(odd)]


def table(spark: SparkSession, rows) -> DataFrame:
    """The rows with extra columns whose names the operators also use."""
    return spark.createDataFrame([(*row, 1, "own") for row in rows], f"{SCHEMA}, shard int, Kept string").repartition(3)


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
