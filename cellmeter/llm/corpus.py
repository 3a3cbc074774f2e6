"""Column and sampling helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = ["row_id", "row_hash"]
ROW_KEY_SCHEMA = "row_id long, row_hash long"


def whole_text(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def row_key() -> list[Column]:
    """Return two non-null key columns that identify documents even when ids are null or duplicated.

    Only rows with the same id and text share a key, and the key is deterministic across task retries.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("row_id"),
        F.xxhash64("doc_id", "text").alias("row_hash"),
    ]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add the row key and nest all input columns in a ``row`` struct to avoid collisions with intermediate columns."""
    return docs.select(*row_key(), F.struct("*").alias("row"))


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the ``results`` columns, replacing any columns with the same name."""
    field_names = rows.schema["row"].dataType.names
    row_columns = {
        name.lower() if name.lower() in results else name: F.col("row")[name]
        for name in field_names
    }
    return rows.select(
        *(column.alias(name) for name, column in (row_columns | results).items())
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct column as top-level columns."""
    rows = docs.select(F.struct("*").alias("row"), struct_col.alias("results"))
    return unpack_rows(
        rows,
        **{
            name: F.col("results")[name]
            for name in rows.schema["results"].dataType.names
        }
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose their shard count."""
    return docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id``, dropping nulls, other values and ids with conflicting labels."""
    label = F.col("label").cast("int")
    return (
        labels.where(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.when(F.min(label) == F.max(label), F.min(label)).alias("label"))
        .dropna()
    )


def sample_labels(labels: DataFrame, max_labelled: int) -> DataFrame:
    """Deterministically sample up to ``max_labelled`` cleaned labels, capping each class at half that limit."""
    negatives, positives = (
        clean_labels(labels)
        .where(F.col("label") == value)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labelled // 2)
        for value in (0, 1)
    )
    return negatives.union(positives)


def join_sample_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Inner join a sample to the corpus on ``doc_id`` to add ``text``, taking the minimum text for duplicate ids.

    The sample is broadcast, so its size must be bounded.
    """
    joined = docs.select("doc_id", whole_text().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    return joined.groupBy(*sample.columns).agg(F.min("text").alias("text"))
