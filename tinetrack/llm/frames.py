"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tinetrack.parallel import repartition_if_small
from tinetrack.scratch import materialise

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Labels for a subset of the documents, each 0, 1 or null.
    "labels": "doc_id bigint, quality int, toxic int",
    # Evaluation items, which must not leak into training data.
    "benchmark": "item_id bigint, text string",
}

# Each salt bucket takes one bit of a bigint bitmask.
_NUM_SALT_BUCKETS = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in :data:`TABLE_SCHEMAS` from ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning it across all cores if it is a single small file."""
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def row_key() -> Column:
    """Hash the id and text into a surrogate key, so that ids may be duplicated or null."""
    return F.unhex(
        F.md5(F.format_string("%s %s", "doc_id", F.md5(text_or_empty())))
    ).alias("row_key")


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and update ``n_chars`` if that column exists."""
    updated_df = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated_df
    original_n_chars = F.col("n_chars").try_cast("bigint")
    return updated_df.withColumn(
        "n_chars", F.coalesce(F.length("text"), original_n_chars)
    )


def with_struct_fields(
    df: DataFrame, struct_col: Column, source: str | None = None
) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing any with the same names.

    A step that needs temporary columns can first pack the caller's columns into a struct to avoid
    name collisions, then pass its name as ``source`` to restore only those columns.
    """
    fields = F.inline(F.array(struct_col))
    added_names = {name.lower() for name in df.select(fields).columns}
    prefix = f"{source}." if source else ""
    input_names = df.select(f"{prefix}*").columns
    return df.select(
        *(
            prefix + quote_identifier(n)
            for n in input_names
            if n.lower() not in added_names
        ),
        fields,
    )


def quote_identifier(name: str) -> str:
    """Quote a column name for Spark's parser, so that it may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52


def bounded_sample(df: DataFrame, limit: int, *key_cols: Column | str) -> DataFrame:
    """Sample up to ``limit`` rows by smallest hash of ``key_cols``, regardless of partitioning."""
    sample_key = deterministic_uniform(*key_cols)
    # Pre-filter so that the task applying the final limit gets only slightly more rows than needed.
    fraction = (1.2 * limit + 100) / max(df.count(), 1)
    return df.where(sample_key < fraction).orderBy(sample_key).limit(limit)


def get_document_labels(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return each labelled ``doc_id`` in ``docs`` with its maximum valid (0 or 1) ``label``."""
    valid_labels = labels.where(F.col(label_col).isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    return materialise(
        valid_labels.groupBy("doc_id").agg(F.max(label_col).alias("label")), "labels"
    )


def join_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Join each row to its group's ``aggregates``, keeping the groups that satisfy ``having``.

    This is a skew-safe alternative to a window over ``key``, which puts each group in one task.
    Rows are salted by ``salt_by``, and aggregates are replicated only for the salts present in the
    group, so salting costs small groups nothing extra. ``df`` is read twice.
    """
    salted_df = df.withColumn("salt", F.pmod(F.hash(salt_by), F.lit(_NUM_SALT_BUCKETS)))
    agg_df = salted_df.groupBy(key).agg(
        *aggregates, F.expr("bit_or(shiftleft(1L, salt)) AS salts")
    )
    if having is not None:
        agg_df = agg_df.where(having)
    salts = F.filter(
        F.expr(f"sequence(0, {_NUM_SALT_BUCKETS - 1})"),
        lambda n: F.bit_get("salts", n) == 1,
    )
    replicated_df = agg_df.withColumn("salt", F.explode(salts)).drop("salts")
    return salted_df.join(replicated_df, [key, "salt"]).drop("salt")
