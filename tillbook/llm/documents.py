"""Keys for joining results back to documents, so intermediate results can omit the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.scratch import materialize

DOC_KEY_COLUMNS = ["doc_key", "version"]
KEY_DDL = "doc_key long, version int"

# A broadcast table of 500,000 keys takes tens of megabytes.
MAX_BROADCAST_DOCUMENTS = 500_000
_NULL_ID_SENTINEL = 2**63 - 1


def key_columns() -> list[Column]:
    """Return the join key: the id (nulls last) and a text hash to disambiguate duplicate ids."""
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return [doc_key.alias("doc_key"), F.hash("text").alias("version")]


def key_to_doc_id(doc_key: Column) -> Column:
    return F.nullif(doc_key, F.lit(_NULL_ID_SENTINEL))


def text_or_empty(column_name: str = "text") -> Column:
    return F.coalesce(F.col(column_name), F.lit(""))


def wrap_with_key(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``doc`` struct alongside its key to avoid column name collisions."""
    return docs.select(F.struct("*").alias("doc"), *key_columns())


def drop_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded``. Small key sets are broadcast, large ones shuffled."""
    keys = materialize(excluded.select(*DOC_KEY_COLUMNS))
    if keys.count() <= MAX_BROADCAST_DOCUMENTS:
        keys = F.broadcast(keys)
    return wrap_with_key(docs).join(keys, DOC_KEY_COLUMNS, "left_anti").select("doc.*")


def training_sample(df: DataFrame, id_column: str, size: int) -> DataFrame:
    """Deterministically sample the rows of at most ``size`` ids by taking the lowest id hashes."""
    id_hash = F.xxhash64(id_column)
    # Prefilter so that only about twice the sample size reaches the final top-k task.
    fraction = min(1.0, (2 * size + 100) / max(df.count(), 1))
    hashes = df.select(id_hash.alias("draw")).filter(
        F.col("draw") <= (2 * fraction - 1) * 2.0**63
    )
    lowest_hashes = hashes.orderBy("draw").limit(size)
    return df.filter(id_hash <= F.lit(lowest_hashes.agg(F.max("draw")).first()[0]))
