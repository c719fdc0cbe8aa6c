"""What a benchmark takes in memory, and matches when it is too large for a broadcast."""

from feedlens.llm import decontamination
from feedlens.llm.tables import broadcast_if_small, stored_bytes


def test_long_items_take_memory_by_their_length(spark, monkeypatch):
    sizes, tables = [], []

    def measured(rows):
        sizes.append(stored_bytes(rows))
        tables.append(broadcast_if_small(rows, max_bytes=0))
        return tables[-1]

    monkeypatch.setattr(decontamination, "broadcast_if_small", measured)
    for n in (500, 2_000):
        item = " ".join(f"w{i}" for i in range(n))
        bench = spark.createDataFrame([(1, item)], "item_id long, text string")
        docs = spark.createDataFrame([(1, "so " + " ".join(item.split()[n - 13:])), (2, " ".join(item.split()[:12]))], "doc_id long, text string")
        found = decontamination.contaminated(docs, bench).collect()
        assert [(r.doc_id, r.seed_hits, r.first_word) for r in found] == [(1, 12, 1)]
    assert sizes[1] < 5 * sizes[0]
