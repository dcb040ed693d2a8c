"""Tables in which an id may be repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import stored


def one_row_each(docs: DataFrame) -> DataFrame:
    """One row for each doc_id, the one with the least text; rows without an id stay.

    Ids are counted first, so texts are only shuffled when some id is repeated.
    """
    repeated = stored(docs.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id"))
    if repeated.isEmpty():
        return docs
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    chosen = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min_by(row, F.coalesce("text", F.lit(""))).alias("row"))
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(chosen.select("row.*"))
