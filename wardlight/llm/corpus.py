"""Common column expressions for document tables, and keys for joining results back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.joins import salted_join
from wardlight.operators.skew import find_hot_keys
from wardlight.sources.dataset import table_path

# A word is a run of any characters except ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def with_valid_text(docs: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 bytes with U+FFFD, since Spark accepts them but tokenizers do not."""
    return docs.withColumn("text", F.make_valid_utf8(text()))


def text_key() -> Column:
    """Return the join key for per-text results. Rows with the same ID and text share the same results."""
    return F.struct(doc_id(), F.xxhash64(text()).alias("text_hash")).alias("doc")


def row_key(docs: DataFrame) -> Column:
    """Return a key that distinguishes rows differing in any column, for plans that make per-row decisions."""
    columns = [F.col("`{}`".format(name.replace("`", "``"))) for name in docs.columns]
    row_hash = F.xxhash64(*(F.xxhash64(column.cast("string")) for column in columns))
    return F.struct(doc_id(), row_hash.alias("row_hash")).alias("row_key")


def random_sort_key(seed: int) -> Column:
    """Return a pseudorandom sort key that depends only on the seed, document ID and text."""
    return F.xxhash64(F.lit(seed), text_key()).alias("draw")


def document_struct() -> Column:
    """Pack all columns into a `document` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("document")


def attach_documents(plan: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each row of `plan` to its `document` on `row_key`. The texts are shuffled once."""
    distinct_docs = (
        docs.select(row_key(docs), document_struct())
        .dropDuplicates(["row_key"])
        .hint("merge")
    )
    return salted_join(
        plan, distinct_docs, ["row_key"], find_hot_keys(plan, ["row_key"])
    )


def unpack_with_text(packed: DataFrame, new_text: Column) -> DataFrame:
    """Unpack `document`, updating `text` and `n_chars` (if present) wherever `new_text` is not null."""
    document = F.col("document")
    schema = packed.schema["document"].dataType
    updated = document.withField("text", F.coalesce("new_text", document["text"]))
    if "n_chars" in schema.names:
        length = F.length("new_text").cast(schema["n_chars"].dataType)
        updated = updated.withField("n_chars", F.coalesce(length, document["n_chars"]))
    return (
        packed.select("document", new_text.alias("new_text"))
        .select(updated.alias("row"))
        .select("row.*")
    )
