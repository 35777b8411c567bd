import duckdb
from pyspark.sql import functions as F

from lakeshore.llm.exact_dedup import DUPLICATE_MARKS_SQL, drop_duplicates, duplicate_marks
from lakeshore.llm.queries import exact_duplicates

ROWS = [(1, "Same TEXT"), (2, "same text"), (3, "Élan"), (4, "élan"), (5, None), (6, ""),
        (7, "other"), (None, "other"), (None, "alone"), (8, "x" * 200_000), (9, "X" * 200_000)]


def marks(df):
    return {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in df.collect()}


def test_copies_nulls_and_case(make_docs):
    assert marks(duplicate_marks(make_docs(ROWS))) == {
        (1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 1, True), (5, 6, 2, False),
        (6, 6, 2, True), (7, 7, 2, True), (None, 7, 2, False), (None, None, 1, True),
        (8, 9, 2, False), (9, 9, 2, True)}


def test_colliding_hashes_do_not_join_different_texts(make_docs):
    docs = make_docs(ROWS)
    weak = lambda content: F.substring(F.md5(content), 1, 1)
    assert marks(duplicate_marks(docs, content_hash=weak)) == marks(duplicate_marks(docs))
    assert drop_duplicates(docs, content_hash=weak).count() == 7


def test_drop_duplicates_keeps_whole_rows_of_the_largest_id(spark):
    docs = spark.createDataFrame(
        [(1, "A b", "x", 1), (2, "a B", "y", 2), (2, "a B", "y", 2), (3, None, None, None)],
        "doc_id BIGINT, text STRING, content STRING, kept INT")
    got = {tuple(r) for r in drop_duplicates(docs).collect()}
    assert drop_duplicates(docs).columns == docs.columns
    assert got == {(2, "a B", "y", 2), (3, None, None, None)}


def test_empty_table(make_docs):
    assert duplicate_marks(make_docs([])).count() == 0
    assert drop_duplicates(make_docs([])).count() == 0


def test_query_matches_sql(spark, sf_small):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf_small}/documents.parquet'")
    expected = set(con.execute(DUPLICATE_MARKS_SQL).fetchall())
    assert {tuple(r) for r in exact_duplicates(spark, sf_small).collect()} == expected
