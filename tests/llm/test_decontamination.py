import hashlib
import random
import re

from lakeshore.llm.decontamination import Benchmark, normal_words, text_spans, with_overlaps
from lakeshore.llm.queries import benchmark_overlaps


def brute_force(text, items, window):
    """Hit word numbers and matching item ids, window by window."""
    words, hit, found = normal_words(text), set(), set()
    for item_id, item in items:
        wanted = normal_words(item)
        size = min(window, len(wanted))
        for at in range(len(wanted) - size + 1 if size else 0):
            for start in range(len(words) - size + 1):
                if words[start:start + size] == wanted[at:at + size]:
                    hit.update(range(start, start + size))
                    found.add(item_id)
    return hit, found


def test_overlaps_match_a_search_for_every_window():
    rng = random.Random(3)
    for window in (2, 3, 4, 5):
        for _ in range(150):
            pick = lambda n: " ".join(rng.choice("aab") for _ in range(n))
            items = [(str(i), pick(rng.randrange(0, 12))) for i in range(3)]
            text = pick(rng.randrange(0, 40))
            runs = Benchmark(items, window).overlaps(normal_words(text))
            hit, found = brute_force(text, items, window)
            assert {w for a, b, _ in runs for w in range(a, b)} == hit
            assert {item for _, _, item in runs} == found


def test_words_end_at_ascii_characters_only():
    text = "Where\u00a0is THE\u3000quiet\u2003river,\u0085today?  \tyes\x1fno \u2028 end"
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    assert normal_words(text) == re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_blocks_odd_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame(
        [(1, "Where is the QUIET river, today?", 5), (2, None, 6), (3, "", 7), (4, "nothing here", 8),
         (5, "word " * 100_000 + "where is the quiet river", 9)], "doc_id BIGINT, text STRING, n_words INT")
    items = spark.createDataFrame([("a", "where is the quiet river"), ("b", "quiet river"), (None, "x"),
                                   ("c", None), ("d", "?!"), ("a", "where is the quiet river")],
                                  "item_id STRING, text STRING")
    for block_bytes in (1, 1 << 20):
        got = {r.doc_id: r.overlap for r in with_overlaps(docs, items, window=4, block_bytes=block_bytes).collect()}
        assert {r.item for r in got[1].runs} == {"a", "b"} == {r.item for r in got[5].runs}
        assert (got[1].n_words, got[2].n_words, got[5].n_words) == (6, 0, 100_005)
        assert got[2].runs == got[3].runs == got[4].runs == []
    assert with_overlaps(docs.limit(0), items).collect() == []
    assert all(r.overlap.runs == [] for r in with_overlaps(docs, items.limit(0)).collect())


def test_items_without_an_id_count(spark, tmp_path):
    docs = [(1, "where is the quiet river"), (2, "a red hen sat down"), (3, "nothing here")]
    items = [(None, "where is the quiet river"), ("b", "where is the quiet river"), (None, "a red hen sat down")]
    spark.createDataFrame(docs, "doc_id BIGINT, text STRING").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id STRING, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: (r.n_hit, r.n_items, r.items_sha256, r.contaminated)
           for r in benchmark_overlaps(spark, str(tmp_path)).collect()}
    ids = {n: hashlib.sha256(n.encode()).hexdigest() for n in ("b", "")}
    assert got == {1: (5, 1, ids["b"], True), 2: (5, 0, ids[""], True), 3: (0, 0, ids[""], False)}


def test_spans_point_into_the_original_text():
    text = "Ça: «Where IS» the\tquiet river?"
    runs = Benchmark([("a", "is the quiet")], 13).overlaps(normal_words(text.replace("»", " ")))
    (start, end, _), = text_spans(text.replace("»", " "), runs)
    assert text[start:end].replace("»", " ") == "IS  the\tquiet"


def test_query_matches_a_search_for_every_window(spark, sf_small):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    items = [(str(r.item_id), r.text) for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").collect()]
    windows = {}
    for item_id, text in items:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        for at in range(max(1, len(words) - 12)):
            windows.setdefault(tuple(words[at:at + 13]), set()).add(item_id)
    sizes = {len(w) for w in windows if w}
    contaminated = 0
    for r in benchmark_overlaps(spark, sf_small).collect():
        words = normal_words(docs[r.doc_id])
        hit, found = set(), set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[start:start + size])):
                    hit.update(range(start, start + size))
                    found |= ids
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(words), len(hit), len(found), digest)
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
        contaminated += r.contaminated
    assert contaminated
