import random
import re

import pytest
from pyspark.sql import functions as F

from lakeshore.llm.line_quality import keep_good_lines, line_quality, text_marks


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_counts_match_patterns(make_docs):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "one", "a b c d\n" * 3, " \n ", "é|#$ \r\n" * 20]
    for _ in range(60):
        words = [rng.choice(["x", "y", "<b>", "ça", "z9"]) + rng.choice(["", "", "1"]) for _ in range(rng.randrange(90))]
        texts.append("".join(w + rng.choice([" ", " ", "  ", "\n", "\r\n"]) for w in words))
    docs = make_docs(list(enumerate(texts)))
    got = docs.select("doc_id", text_marks("text").alias("m")).select("doc_id", "m.*").collect()
    for r in got:
        expected = by_hand(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, texts[r.doc_id]


@pytest.fixture(scope="module")
def web(spark):
    """Two hosts with a notice in every page of one; made up for this test."""
    rng = random.Random(2)

    def prose(count):
        return " ".join("".join(rng.choices("abcdefgh", k=9)) for _ in range(count))

    notice = "All rights reserved by this site since {} and for ever after, ask us before you copy or print any page"
    rows = [(i, f"{prose(40)}\n{notice.format(1990 + i)}", "a", "en") for i in range(20)]
    rows += [(100 + i, f"{notice.format(2000 + i)}\n{prose(3)}", "a", "en") for i in range(3)]
    rows += [(200 + i, f"{notice.format(2000)}\n{prose(3)}", "b", "en") for i in range(3)]  # rare on this host
    copy = prose(30)
    rows += [(300 + i, copy, "b", "en") for i in range(30)] + [(400, None, "b", None), (401, prose(25), None, None)]
    return spark.createDataFrame(rows, "doc_id INT, text STRING, source STRING, line STRING")


def test_depleted_documents_go(web):
    got = {r.id: r for r in line_quality(web).collect()}
    assert len(got) == web.count()
    assert {i for i, r in got.items() if not r.kept} == {100, 101, 102, 400}
    assert not got[100].base_failed and got[400].base_failed
    assert got[0].lost_words == 21 and got[200].lost_words == 0


def test_boilerplate_is_removed(web):
    kept = keep_good_lines(web)
    assert kept.columns == web.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    before = {r.doc_id: r.text for r in web.collect()}
    assert texts[3] == before[3].split("\n")[0]
    assert texts[200] == before[200] and texts[310] == before[310] and texts[401] == before[401]


def test_empty_table_and_repeated_rows(web):
    assert line_quality(web.limit(0)).collect() == []
    twice = line_quality(web.union(web)).groupBy("id").agg(F.count("*").alias("n"), F.count_distinct("kept").alias("k"))
    assert {(r.n, r.k) for r in twice.collect()} == {(2, 1)}
