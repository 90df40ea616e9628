from collections import defaultdict

from made_up import documents, empty, table
import numpy as np
import pytest

from quarry.llm.queries import document_shards
from quarry.llm.sharding import permuted, sharded


@pytest.mark.parametrize("n", [1, 2, 3, 10, 97, 1000, 4097])
def test_permutation_takes_every_place_once(n):
    places = permuted(np.arange(n), n, seed=5)
    assert sorted(places) == list(range(n))
    assert permuted(np.array([n - 1]), n, seed=5)[0] == places[-1]  # any place can be worked out alone
    assert n < 90 or (permuted(np.arange(n), n, seed=6) != places).mean() > 0.9


def test_shards_are_even_without_gaps_and_repeat(spark):
    rows = [*documents(), (10, "again", "a"), (10, "again", "a"), (None, "no id", "a"), (None, None, None)]
    found = sharded(table(spark, rows), 7).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert found[0].Kept == "own" and len(found[0]) == 6
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.text or "", r.shard, r.slot)
    assert sorted(map(key, found)) == sorted(map(key, sharded(table(spark, rows[::-1]).repartition(5), 7).collect()))
    assert sharded(empty(spark), 7).count() == 0


def test_storage_order_does_not_matter_when_ids_repeat(spark, tmp_path):
    rows = [(k % 7, f"text {k}", "a") for k in range(400)]
    table(spark, rows).write.parquet(f"{tmp_path}/one/documents.parquet")
    table(spark, rows[::-1]).repartition(5).write.parquet(f"{tmp_path}/two/documents.parquet")
    one, two = (sorted(map(tuple, document_shards(spark, f"{tmp_path}/{name}").collect()), key=str) for name in ("one", "two"))
    assert one == two and len({row[2] for row in one}) == 400
