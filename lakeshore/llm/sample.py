"""Bounded training samples of labelled documents, collected to the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Resolution of the sampling rate.
STEPS = 1_000_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_label: int = 1500,
                    max_chars: int = 4000, id_col: str = "doc_id",
                    text_col: str = "text") -> pd.DataFrame:
    """Whole texts of about ``rows_per_label`` rows of each label, as columns ``text`` and ``label``.

    ``labels`` holds ids and the column ``label``.  NULL ids and labels and texts over
    ``max_chars`` characters are left out; both bounds together limit the driver's memory.  The
    choice depends on the ids alone, so a rerun repeats it.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label).alias("label")).dropna()
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    chosen = F.lit(False)
    for value, count in counts.items():
        rate = int(STEPS * min(1, rows_per_label / count))
        chosen |= (F.col("label") == F.lit(value)) & (F.pmod(F.xxhash64("id"), F.lit(STEPS)) < rate)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The broadcast side has about rows_per_label ids for each label, whatever the corpus holds.
    return (texts.filter(F.char_length("text") <= max_chars)
            .join(F.broadcast(labels.filter(chosen)), "id").toPandas()
            .sort_values(["id", "text"], ignore_index=True)[["text", "label"]])
