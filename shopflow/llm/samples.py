"""Bounded samples of labelled texts for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def sampled_texts(docs: DataFrame, labels: DataFrame, per_label: int, longest: int, id_col: str = "doc_id",
                  text_col: str = "text", parts: int = 256) -> list[tuple[str, object]]:
    """Texts and labels of up to ``per_label`` documents for each label, in an order that reruns repeat.

    ``labels(id_col, label)`` is cut to the ids with the smallest hashes before any text is read, and the
    texts are then picked by id, so the result does not grow with the corpus.  The ids are ranked within
    ``parts`` parts of each label first, and only the best of each part are ranked together.  Null ids,
    labels and texts and texts of over ``longest`` characters take no part.
    """
    order = [F.xxhash64(id_col), F.col(id_col)]
    within = Window.partitionBy("label", F.pmod(F.hash(id_col), F.lit(parts))).orderBy(*order)
    chosen = (labels.select(id_col, "label").where(F.col(id_col).isNotNull() & F.col("label").isNotNull())
              .withColumn("place", F.row_number().over(within)).where(F.col("place") <= per_label)
              .withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy(*order)))
              .where(F.col("place") <= per_label).collect())
    if not chosen:
        return []
    texts = {row[0]: row[1] for row in docs.where(F.col(id_col).isin([row[0] for row in chosen]) & (F.length(text_col) <= longest))
             .select(id_col, text_col).orderBy(id_col, text_col).collect()}
    return [(texts[row[0]], row["label"]) for row in sorted(chosen, key=lambda r: (str(r["label"]), r["place"])) if row[0] in texts]
