from collections import Counter, defaultdict

from lakeshore.llm.queries import balanced_shards
from lakeshore.llm.sharding import content_key, histogram_sort
from pyspark.sql import functions as F


def place(docs, **options):
    keyed = docs.withColumns({"key": content_key("text", "doc_id"),
                              "size": F.octet_length("text")})
    return histogram_sort(keyed, "key", "size", **options).collect()


def check_slots(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_hot_group_of_copies_is_split_evenly(make_docs):
    rows = [(i, "copy " * 20 if i % 3 == 0 else f"text {i} " * (i % 17)) for i in range(3000)]
    got = place(make_docs(rows), shards=8)
    assert sorted(r.doc_id for r in got) == list(range(3000))
    check_slots(got)
    sizes = Counter()
    for r in got:
        sizes[r.shard] += r.size
    share = sum(sizes.values()) / 8
    assert len(sizes) == 8 and max(abs(s - share) for s in sizes.values()) <= 200


def test_small_groups_of_copies_stay_together(make_docs):
    got = place(make_docs([(i, f"text {i // 2}") for i in range(4000)]), shards=4, tolerance=0.01)
    shards = defaultdict(set)
    for r in got:
        shards[r.text].add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) == 0


def test_several_runs_in_a_shard_number_without_gaps(make_docs):
    got = place(make_docs([(i, f"text {i}") for i in range(500)]), shards=3, run_bytes=400)
    check_slots(got)
    assert len(got) == 500


def test_odd_rows(make_docs):
    docs = make_docs([(None, None), (None, None), (1, ""), (1, ""), (2, "y" * 100_000)])
    got = place(docs, shards=4)
    assert len(got) == 5
    check_slots(got)
    assert place(make_docs([])) == []


def test_query_places_every_document(spark, sf_small):
    got = balanced_shards(spark, sf_small).collect()
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    assert sorted(r.doc_id for r in got) == sorted(r.doc_id for r in docs.select("doc_id").collect())
    check_slots(got)
    sizes = Counter()
    for r in got:
        sizes[r.shard] += r.size
    share, largest = sum(sizes.values()) / 16, max(r.size for r in got)
    assert len(sizes) == 16 and max(abs(s - share) for s in sizes.values()) <= largest
