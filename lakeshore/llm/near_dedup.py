"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

BagMinHash signatures are cut into bands; texts that agree in a band are candidates, and a link
needs an exact multiset overlap of at least ``threshold``.  Documents with the same shingles share
one fingerprint, so copies meet only once, however many there are.

A band may hold a large family of similar texts, in which comparing all pairs would be quadratic.  Only
the classes (connected components) are wanted, so the members of a band are sorted by the rest of their
signatures, which puts the most similar ones next to each other, and only neighbours of different
classes are compared.  Each of a few rounds sorts by other components and merges the classes it links.
A text has at most two neighbours per band, so the work grows with the texts, whatever the families.

The rounds find nearly all links, and so leave few classes.  A search by rare shingles then finds every
link between texts of different classes, whether they share a band or not.  Without ``exact`` it is left
out: of the merges that comparing all pairs would make, 4 in 100 are then missing in a family of loosely
similar texts, and 1 where copies are close.

Defined results: texts of fewer than five words are one shingle; texts without words (NULL, empty,
punctuation) are alike; rows that repeat an id and its text are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.bag_minhash import band_keys, mix, shingles, signatures, sort_each
from lakeshore.llm.components import connected_components
from lakeshore.llm.prefix_join import numbered_shingles, possible_pairs
from lakeshore.llm.storage import no_constraints, short_lived_shuffles, stored
from lakeshore.llm.text import slices
from lakeshore.session import materialize

#: 30 bands of 6 rows: texts of similarity 0.8 share no band once in 9,000 pairs.
BANDS, ROWS = 30, 6
#: Rounds of comparing neighbours, and the signature components that each sorts by first.
ROUNDS, STEP = 4, 6
SLICE_CHARS = 1 << 21


def fingerprint_column(text: str) -> Column:
    """``content``, a hash of the text's multiset of shingles, ``bands``, its band keys, and ``sketch``.

    The sketch holds one byte for each component of the signature.
    """

    @F.pandas_udf("content BINARY, bands ARRAY<BIGINT>, sketch BINARY")
    def fingerprint(texts: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in texts]
        contents, bands, sketches = [], [], []
        for part in slices(texts, SLICE_CHARS):
            size = part.stop - part.start
            docs, hashes, counts = shingles(texts[part])
            times = signatures(docs, hashes, counts, size, BANDS * ROWS)
            bands.extend(band_keys(times, ROWS))
            sketches.extend(row.tobytes() for row in (mix(times.view(np.uint64)) & np.uint64(255)).astype(np.uint8))
            cuts = np.searchsorted(docs, np.arange(size + 1))
            bag = np.stack([hashes, counts.astype(np.uint64)], axis=1)
            contents.extend(xxhash.xxh3_128_digest(bag[a:b].tobytes()) for a, b in zip(cuts, cuts[1:]))
        return pd.DataFrame({"content": contents, "bands": bands, "sketch": sketches})

    return fingerprint(text)


def similarities(lefts: list[str], rights: list[str]) -> np.ndarray:
    """The exact weighted Jaccard similarity of each pair of texts."""
    docs, tokens = numbered_shingles([text for pair in zip(lefts, rights) for text in pair])
    pairs = docs // 2
    sizes = np.bincount(pairs, minlength=len(lefts))
    # A text has no token twice, so equal ones within a pair are shared.
    sort_each(tokens, sizes)
    same = (pairs[1:] == pairs[:-1]) & (tokens[1:] == tokens[:-1])
    shared = np.bincount(pairs[1:][same], minlength=len(lefts))
    return shared / np.maximum(1, sizes - shared)


def similarity_column(left: str, right: str) -> Column:
    @F.pandas_udf("double")
    def similarity(lefts: pd.Series, rights: pd.Series) -> pd.Series:
        lefts, rights = [t or "" for t in lefts], [t or "" for t in rights]
        longer = [max(pair, key=len) for pair in zip(lefts, rights)]
        parts = [similarities(lefts[s], rights[s]) for s in slices(longer, SLICE_CHARS)]
        return pd.Series(np.concatenate(parts) if parts else [])

    return similarity(left, right)


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           threshold: float = 0.8, exact: bool = True) -> DataFrame:
    """One row per document: ``id``, ``version`` (hash of the text) and ``class``, a number.

    Documents of one class are copies or linked by a chain of similar texts.  The numbers differ
    between runs.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                        F.col(text_col).alias("text"))
    with short_lived_shuffles(docs.sparkSession), no_constraints(docs.sparkSession):
        marks = materialize(texts.select("id", "version", fingerprint_column("text").alias("mark"))
                            .select("id", "version", "mark.*"))
        # Copies share all bands: each fingerprint becomes one node, with the document that bears it.
        nodes = materialize(marks.groupBy("content")
                            .agg(F.min(F.struct("id", "version")).alias("bearer"), F.first("bands").alias("bands"),
                                 F.first("sketch").alias("sketch"))
                            .withColumn("node", F.monotonically_increasing_id()))
        classes = _linked_nodes(texts, nodes, threshold, exact)
    classes = (nodes.select("content", "node").join(classes, "node", "left")
               .select("content", F.coalesce("class", "node").alias("class")))
    return marks.select("id", "version", "content").join(classes, "content").drop("content")


def _linked_nodes(texts: DataFrame, nodes: DataFrame, threshold: float, exact: bool) -> DataFrame:
    """The ``class`` of every ``node`` that may be similar to another."""
    members = nodes.select("node", F.posexplode("bands").alias("number", "band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("band")
    members = materialize(members.join(shared, "band"))
    classes = materialize((nodes if exact else members).select("node", F.col("node").alias("class")).distinct())
    bearers = nodes.join(classes, "node").select("node", "bearer.*")
    candidates = (
        texts.join(bearers, texts["id"].eqNullSafe(bearers["id"]) & (texts["version"] == bearers["version"]))
        .select("node", "text").dropDuplicates(["node"]))
    members = materialize(members.join(nodes.select("node", "sketch"), "node")
                          .select("node", "band", _following("sketch", "number").alias("rest")))

    with stored(candidates) as candidates:
        for round_ in range(ROUNDS):
            pairs = _neighbours(members.join(classes, "node"), round_)
            links = materialize(_similar(pairs, candidates, threshold))
            if links.isEmpty():
                break
            classes = _merged(classes, links)
        if exact:
            pairs = possible_pairs(candidates.join(classes, "node"), threshold)
            classes = _merged(classes, materialize(_similar(pairs, candidates, threshold)))
    return classes


def _following(sketch: str, band: str) -> Column:
    """The signature components after those of a band, as many as the rounds sort by first."""
    return F.substring(F.concat(sketch, sketch), (F.col(band) + 1) * ROWS + 1, F.lit(ROUNDS * STEP))


def _neighbours(placed: DataFrame, round_: int) -> DataFrame:
    """Members next to each other in a band, as pairs ``a``, ``b`` of different classes.

    ``placed`` holds the members of every band with their class; ``a`` and ``b`` are structs of
    ``node`` and ``class``.  A large band is sorted by several tasks.
    """
    start = round_ * STEP
    order = F.concat(F.substring("rest", start + 1, ROUNDS * STEP), F.substring("rest", 1, start))
    ordered = (placed.select("band", order.alias("rest"), "node", "class")
               .repartitionByRange("band", "rest").sortWithinPartitions("band", "rest", "node").drop("rest"))

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = batch if last is None else pd.concat([last, batch])
            band, node, class_ = (rows[c].to_numpy() for c in ("band", "node", "class"))
            near = (band[1:] == band[:-1]) & (class_[1:] != class_[:-1])
            last = rows.tail(1)
            yield pd.DataFrame({"node": node[:-1][near], "class": class_[:-1][near],
                                "other_node": node[1:][near], "other_class": class_[1:][near]})

    one, other = F.struct("node", "class"), F.struct(F.col("other_node").alias("node"), F.col("other_class").alias("class"))
    return (ordered.mapInPandas(pairs, "node BIGINT, class BIGINT, other_node BIGINT, other_class BIGINT")
            .select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct())


def _similar(pairs: DataFrame, candidates: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` whose texts have at least the similarity ``threshold``."""
    left, right = (candidates.select(F.col("node").alias(f"{side}_node"), F.col("text").alias(side))
                   for side in ("left", "right"))
    return (pairs.join(left, F.col("a.node") == F.col("left_node"))
            .join(right, F.col("b.node") == F.col("right_node"))
            .filter(similarity_column("left", "right") >= threshold).select("a", "b"))


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` with all linked ones under the number of the least."""
    roots = connected_components(links.select(F.col("a.class").alias("a"), F.col("b.class").alias("b")))
    return materialize(classes.join(roots.toDF("class", "root"), "class", "left")
                       .select("node", F.coalesce("root", "class").alias("class")))


def class_leaders(classes: DataFrame) -> DataFrame:
    """For each class the document that stays (the least id) and the number of documents."""
    return (classes.groupBy("class")
            .agg(F.min(F.struct("id", "version")).alias("keep"), F.count(F.lit(1)).alias("class_size")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         threshold: float = 0.8) -> DataFrame:
    """The documents with one of each class left, whole rows; no two of them are similar."""
    keep = class_leaders(near_duplicate_classes(docs, id_col, text_col, threshold)).select("keep.*")
    return docs.join(keep, docs[id_col].eqNullSafe(keep["id"])
                     & (F.xxhash64(docs[text_col]) == keep["version"]), "left_semi")
