"""Deduplicate documents by id and split long ones into chunks for parallel processing."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from demandlab.functions.numbers import as_column
from demandlab.llm.scratch import materialize_table
from demandlab.llm.tasks import flat_map_rows

_CHUNK_SCHEMA = "row bigint, chunk int, n_chunks int, origin bigint, start int, end int, text string"


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(as_column(text), lit(""))


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content_col`` value per id.

    Ties go to the row whose other columns, cast to a string, sort last, so task retries are
    deterministic. Ids are checked first to avoid shuffling full rows when they are already unique.
    """
    df = df.where(col(id_col).isNotNull())
    if df.groupBy(id_col).count().where("count > 1").isEmpty():
        return df
    sort_key = struct(content_col, struct("*").dropFields(content_col).cast("string"))
    keyed_df = df.select(id_col, sort_key.alias("order"), struct("*").alias("row"))
    return (
        keyed_df.groupBy(id_col)
        .agg(max_by("row", "order").alias("row"))
        .select("row.*")
    )


def prepare_documents(docs: DataFrame) -> DataFrame:
    """Normalize documents to two columns: a unique ``doc_id`` and a non-null ``text``."""
    doc_id = col("doc_id").cast("bigint")
    return deduplicate_by_id(docs.select(doc_id, text_or_empty().alias("text")))


def split_by_length(docs: DataFrame, max_chars: int) -> tuple[DataFrame, DataFrame]:
    """Split documents into short and long; the long ones are materialized with a ``row`` id.

    Both results have ``text`` and ``others``, a struct of the input columns. Because a struct
    cannot be empty, it keeps a blank placeholder ``text`` field, which callers drop.
    """
    other_cols = struct("*").withField("text", lit("")).alias("others")
    texts = docs.select(other_cols, text_or_empty().alias("text"))
    is_long = (octet_length("text") > max_chars) & (length("text") > max_chars)
    long_texts = texts.where(is_long).withColumn("row", monotonically_increasing_id())
    return texts.where(~is_long), materialize_table(long_texts)


def overlapping_chunks(
    texts: DataFrame,
    chunk_chars: int,
    overlap: int,
    prepare: Callable[[str], str] = str,
) -> DataFrame:
    """Split each preprocessed text into evenly sized chunks and rebalance them across partitions.

    A chunk's ``text`` starts at offset ``origin`` in the full text. ``text[start:end]`` is its
    core of at most ``chunk_chars`` characters, with up to ``overlap`` more on either side.
    """

    def split_text(row_id: int, text: str) -> Iterator[tuple]:
        text = prepare(text)
        n_chunks = max(1, -(-len(text) // chunk_chars))
        for chunk_idx in range(n_chunks):
            start, end = (len(text) * i // n_chunks for i in (chunk_idx, chunk_idx + 1))
            offset = max(0, start - overlap)
            chunk_text = text[offset : end + overlap]
            yield row_id, chunk_idx, n_chunks, offset, start - offset, end - offset, chunk_text

    chunks = flat_map_rows(texts.select("row", "text"), split_text, _CHUNK_SCHEMA)
    return chunks.hint("rebalance", "row", "chunk")
