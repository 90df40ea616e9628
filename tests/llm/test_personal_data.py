import hashlib
import random
import re

from made_up import documents, empty, table

from quarry.llm.personal_data import luhn, masked, mod97, personal_data, spans
from quarry.llm.queries import personal_data_scan

# All names, numbers and addresses below are made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
ODD = [
    "a@b.c_d@e.f @x.y.z@q.r a@b_c@d.e, me@here. you@there.org.",
    "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.004 9.9.9 1.2.3 .5.6.7.8 10.0.0.1.",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111  1111 1111 1111 43219876543210987654321",
    "+1 (017) 555-7713 +12 +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 +49(0)30.1234567-- ++3312345678",
    "é@b.c 😀 x@y.zz ٣٤٥.1.1.1 1.1.1.1",
]


def plain(text):
    right = {
        "email": lambda d, s: True,
        "ip": lambda d, s: all(int(part) <= 255 for part in s.split(".")),
        "card": lambda d, s: 14 <= len(d) <= 19 and sum(int(c) if k % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(c)] for k, c in enumerate(d[::-1])) % 10 == 0,
        "phone": lambda d, s: 10 <= len(d) <= 15,
    }
    found = [(m.start(), k, kind, m.end()) for k, kind in enumerate(PATTERNS) for m in re.finditer(PATTERNS[kind], text or "")
             if right[kind]("".join(re.findall("[0-9]", m.group())), m.group())]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_basic_kinds_equal_plain_expressions(spark, tmp_path):
    r = random.Random(5)
    noise = ["".join(r.choices("0123456789.+-() @ab_", k=r.randint(1, 60))) for _ in range(400)]
    rows = documents() + [(20_000 + k, text, "a") for k, text in enumerate(ODD + noise)]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in personal_data_scan(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        wanted, row = plain(text), found[doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(wanted).encode()).hexdigest(), text
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(f"{kind}:") for s in wanted) for kind in PATTERNS]
        assert set(wanted) <= set(row.spans.split(",")) | {""}


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765433")


def test_words_nearby_decide_about_unsure_numbers():
    kinds = lambda text: [kind for kind, *_ in spans(text)]
    assert kinds("call me: 030 1234567") == ["local_phone"] and kinds("order 030 1234567") == []
    assert kinds("SSN 078-05-1120") == ["social_security"] and kinds("part 078-05-1120") == []
    assert kinds("pay to GB82 WEST 1234 5698 7654 32 NOW OR NEVER") == ["iban"] and kinds("GB82 WEST 1234 5698 7654 33") == []
    assert spans("card 4111111111111111")[0][3] > spans("item 4111111111111111")[0][3]


def test_long_runs_are_read_once():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1" + " " * 300_000, "AB12" * 75_000):
        assert isinstance(spans(text), list)


def test_masking_keeps_the_rest(spark):
    rows = [(1, "write to jo@example.org, or call +1 (017) 555-7713 now", "a"), (1, None, None), (None, "", "a"), (2, "nothing", "a")]
    left = masked(table(spark, rows))
    assert left.columns == table(spark, rows).columns
    assert sorted(left.select("text").toPandas()["text"].fillna("null")) == ["", "nothing", "null", "write to [email], or call [phone] now"]
    assert sorted((r.doc_id or 0, len(r.spans)) for r in personal_data(table(spark, rows)).collect()) == [(0, 0), (1, 0), (1, 2), (2, 0)]
    assert personal_data(empty(spark)).count() == 0
