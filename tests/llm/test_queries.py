"""The ready-to-run jobs, compared with plain Python over small tables made up for the test."""

from hashlib import sha256
import math
import re
from zlib import crc32

from made_up import documents, low, plain_words, tokens
import pytest
from test_decontamination import hits
from test_near_dedup import grouped

from quarry.llm import queries

# Made-up addresses and numbers; the card number is a well-known example that passes its checksum.
PERSONAL = ["write to jo.doe@example.org, or call +1 (202) 555-0143!", "from 10.0.0.256 to 192.168.1.20 and 1.2.3.4.5", "é 4111 1111 1111 1111 or 4111-1111-1111-1112"]
NOTICES = ["Released under the MIT License; or GNU general public license. CC BY 4.0", "apache, license: Apache License mit license"]


@pytest.fixture(scope="module")
def rows():
    return [*documents(7, 40), *((20_000 + k, text, "a") for k, text in enumerate(PERSONAL + NOTICES))]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items(rows), "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def items(rows):
    return [(k, " ".join(plain_words(text)[k : k + 15])) for k, (_, text, _) in enumerate(rows[:12])] + [(100, None)]


def digest(text):
    return sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def result(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_contaminated_documents(spark, rows, folder):
    expected = []
    for i, text, _ in rows:
        n, hit, found = hits(text, items(rows))
        expected.append((i, n, hit, len(found), digest(",".join(found)), hit > 0))
    assert result(queries.contaminated_documents(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == sorted(expected)
    assert 0 < sum(e[5] for e in expected) < len(expected)


def test_duplicate_documents(spark, rows, folder):
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = sorted((i, min(ids), len(ids), i == min(ids), digest(text)) for text, ids in groups.items() for i in ids)
    assert result(queries.duplicate_documents(spark, folder), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == expected


def test_near_duplicate_documents(spark, rows, folder):
    assert result(queries.near_duplicate_documents(spark, folder), "doc_id", "n_shingles", "component_id", "kept") == grouped(rows, 2, 80)


def test_document_shards(spark, rows, folder):
    found = queries.document_shards(spark, folder).collect()
    data = {i: (text or "").encode() for i, text, _ in rows}
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in found) == sorted((i, len(d) + 8, crc32(d)) for i, d in data.items())
    assert {(r.law, r.grown_shard) for r in found} == {("rows", None)}
    for shard in range(24):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (len(rows) // 24, len(rows) // 24 + 1)


def test_source_mix(spark, rows, folder):
    found = {r.doc_id: r for r in queries.source_mix(spark, folder).collect()}
    assert {i: r["size"] for i, r in found.items()} == {i: len(tokens(text)) for i, text, _ in rows}
    for source in {r.source for r in found.values()}:
        own = [r for r in found.values() if r.source == source]
        assert {r.source_size for r in own} == {sum(r["size"] for r in own)}
        assert all(0 <= r.taken <= 2 * r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)
    total = sum(r["size"] for r in found.values())
    assert sum({r.source: r.target for r in found.values()}.values()) == pytest.approx(1.5 * total)


def test_document_scores(spark, rows, folder):
    words = {i: [*tokens(low(text)), None] for i, text, _ in rows}
    learned = {i for i in words if crc32(str(i).encode()) % 10}
    seen = {}
    for i in learned:
        for w in words[i]:
            seen[w] = seen.get(w, 0) + 1
    total = sum(seen.values())
    found = {r.doc_id: r for r in queries.document_scores(spark, folder).collect()}
    assert found.keys() == words.keys()
    for i, said in words.items():
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i not in learned, len(said), sum(w in seen for w in said), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen.get(w, 0) + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in said))
        assert r.score <= 0


def test_repeated_strings(spark, rows, folder):
    seen, expected = set(), []
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k : k + 100])
        expected.append((i, len(data), len(gone), sum(k - 1 not in gone for k in gone), digest(bytes(b for k, b in enumerate(data) if k not in gone))))
    assert result(queries.repeated_strings(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_repeated_passages(spark, rows, folder):
    seen, expected = set(), []
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        said = tokens(text)
        windows = [tuple(said[k : k + 13]) for k in range(len(said) - 12)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(13)}
        seen.update(windows)
        expected.append((i, len(said), len(gone), digest(" ".join(w for k, w in enumerate(said) if k not in gone))))
    assert result(queries.repeated_passages(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_licence_scan(spark, rows, folder):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    expected = []
    for i, text, _ in rows:
        said = plain_words(text)
        places = [(k, label) for p, label in phrases.items() for k in range(len(said)) if said[k : k + len(p.split())] == p.split()]
        at = [k for k, _ in places]
        expected.append((i, len(said), len(at), min(at, default=-1), max(at, default=-1), ",".join(sorted({label for _, label in places}))))
    found = queries.licence_scan(spark, folder).na.fill(-1, ["first_word", "last_word"])
    assert result(found, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == sorted(expected)
    assert all(set(r.base_labels.split(",")) <= {"", *r.labels.split(",")} and 0 <= r.score <= 1 for r in found.collect())


def passes_luhn(number):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_scan(spark, rows, folder):
    digits = lambda said: re.sub("[^0-9]", "", said)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and passes_luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15)}
    expected = []
    for i, text, _ in rows:
        spans = [(m.start(), k, kind, m.end()) for k, (kind, (pattern, right)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text or "") if right(m.group())]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        expected.append((i, *(sum(s[2] == kind for s in spans) for kind in kinds), digest(listed)))
    assert result(queries.personal_data_scan(spark, folder), "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == sorted(expected)
    assert [sum(e[k] for e in expected) for k in range(1, 5)] == [1, 2, 1, 1]
