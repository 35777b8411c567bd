import itertools
import os
import random
from collections import defaultdict

from lakeshore.llm.packing import VOCABULARY, Tokenizer, best_bounds, pack


def padding(counts, bounds):
    return sum(n * (min(b for b in bounds if b >= length) - length) for length, n in counts.items())


def test_bounds_match_a_search_over_all_choices():
    rng = random.Random(1)
    for _ in range(40):
        counts = {rng.randrange(60): rng.randrange(1, 50) for _ in range(9)}
        for buckets in (1, 2, 3, 20):
            bounds = best_bounds(counts, buckets)
            smaller = [n for n in counts if n != max(counts)]
            best = min(padding(counts, [*chosen, max(counts)])
                       for k in range(min(buckets, len(counts))) for chosen in itertools.combinations(smaller, k))
            assert len(bounds) <= buckets and padding(counts, bounds) == best
    assert best_bounds({}, 4) == []


def test_batches_keep_every_token_and_the_budget(spark):
    rng = random.Random(2)
    rows = [(i, "word " * rng.choice([1, 3, 20, 21, 150, 999]), "x") for i in range(400)]
    rows += [(None, None, "x"), (None, "", "x"), (7, "again", None), (7, "again", None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, bucket STRING")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        tokenizer = Tokenizer(file.read())
    got = pack(docs, context=100, buckets=4, batch_tokens=500).collect()
    assert sum(r.n_tokens for r in got) == sum(tokenizer.count(text) for _, text, _ in rows)
    assert {r.doc_id for r in got} == {i for i, _, _ in rows}
    batches = defaultdict(list)
    for r in got:
        assert 0 <= r.n_tokens <= r.padded_tokens <= 100
        batches[r.bucket, r.batch].append(r)
    for (bucket, batch), members in batches.items():
        assert sum(r.padded_tokens for r in members) <= 500
        assert sorted(r.slot for r in members) == list(range(len(members)))
        assert batch == 0 or len(batches[bucket, batch - 1]) >= len(members)
    assert pack(docs.limit(0)).collect() == []
