import random

from lakeshore.llm.span_dedup import RUN_WORDS, drop_repeated_spans, sentence_runs


def sentence(rng, words):
    return " ".join(f"w{rng.randrange(10 ** 7)}" for _ in range(words)).capitalize() + ". "


def clean(docs):
    return {r.doc_id: r.text for r in drop_repeated_spans(docs).collect()}


def test_repeated_passages_go_wherever_they_lie(make_docs):
    rng = random.Random(1)
    rows, expected = [], {}
    for passage_number in range(30):
        lengths = []
        while sum(lengths) <= 2 * RUN_WORDS:
            lengths.append(rng.randrange(1, 30))
        passage = "".join(sentence(rng, n) for n in lengths)
        for copy in range(3):
            before, after = ("".join(sentence(rng, rng.randrange(1, 20)) for _ in range(rng.randrange(4))) for _ in "ab")
            own = passage if copy == 0 else passage.upper().replace(". ", "!\n")
            expected[len(rows)] = before + (own if copy == 0 else "") + after
            rows.append((len(rows), before + own + after))
    assert clean(make_docs(rows)) == expected


def test_short_repeats_stay(make_docs):
    rng = random.Random(2)
    line = sentence(rng, 20)
    rows = [(i, sentence(rng, 20) + line + sentence(rng, 20)) for i in range(50)]
    assert clean(make_docs(rows)) == dict(rows)


def test_repeat_inside_one_document(make_docs):
    rng = random.Random(3)
    passage, middle = "".join(sentence(rng, 15) for _ in range(4)), sentence(rng, 40)
    assert clean(make_docs([(1, passage + middle + passage)])) == {1: passage + middle}


def test_runs_of_long_text_are_few():
    text = "one two three. " * 50_000
    assert len(list(sentence_runs(text))) <= 100_000


def test_odd_rows(spark):
    copy = "Some words here that are said again and again by everyone. " * 6
    docs = spark.createDataFrame(
        [(1, None, 1, "x"), (2, "", 2, "x"), (3, "?!..\n", 3, "x"), (None, copy, 4, "x"), (4, "One. " + copy, 5, None),
         (5, "same row", 6, "x"), (5, "same row", 6, "x")], "doc_id BIGINT, text STRING, removed_chars INT, id STRING")
    got = drop_repeated_spans(docs)
    assert set(got.columns) == set(docs.columns)
    texts = sorted(((r.doc_id or 0, r.text) for r in got.collect()), key=str)
    first = "Some words here that are said again and again by everyone. "
    assert [t for i, t in texts if i in (1, 2, 3, 5)] == [None, "", "?!..\n", "same row", "same row"]
    assert [t for i, t in texts if i == 4] == ["One. "]
    assert all(first in t for i, t in texts if i == 0)
    assert drop_repeated_spans(docs.limit(0)).collect() == []
