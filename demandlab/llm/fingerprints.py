"""Merkle tree fingerprints of text, computed using only built-in Spark functions.

Each line is treated as a paragraph and hashed into a leaf. A section ends at a blank line or at a
paragraph whose hash falls below a threshold (one in eight on average). Because section boundaries
are content-defined, inserting a paragraph does not affect later sections. The root is the hash of
the section hashes. All hashes are SHA-256 with a per-level prefix, so equal roots imply equal text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_prepend,
    array_union,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    posexplode,
    row_number,
    sha2,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from demandlab.functions.numbers import as_column
from demandlab.llm.corpus import prepare_documents, text_or_empty
from demandlab.llm.scratch import ScratchSpace, materialize_table

_SECTION_END_BELOW = "2"


def merkle_tree(text: Column | str = "text") -> Column:
    """Return a struct with the ``root`` hash and ``sections`` of a text, treating null as empty.

    Each section has a ``hash`` and ``paragraphs``. Each paragraph has a ``hash``, a zero-based
    ``line`` number and ``n_chars``, which includes the newline. Cost is linear in the text length.
    """

    def build_leaf(line: Column, index: Column) -> Column:
        size = (length(line) + 1).alias("n_chars")
        return struct(
            _hash_node("paragraph", line).alias("hash"), index.alias("line"), size
        )

    def build_section(paragraphs: Column) -> Column:
        digest = _hash_node("section", paragraphs["hash"])
        return struct(digest.alias("hash"), paragraphs.alias("paragraphs"))

    def is_section_end(paragraph: Column) -> Column:
        return (paragraph["n_chars"] == 1) | (paragraph["hash"] < _SECTION_END_BELOW)

    def group_sections(leaves: Column) -> Column:
        end_leaves = F.filter(
            leaves, lambda x: is_section_end(x) | (x["line"] == F.size(leaves) - 1)
        )

        def slice_leaves(ends: Column) -> Column:
            prev_ends = F.slice(array_prepend(ends, -1), 1, F.size(ends))
            return zip_with(
                prev_ends, ends, lambda prev, end: F.slice(leaves, prev + 2, end - prev)
            )

        return transform(
            _evaluate_once(end_leaves["line"], slice_leaves), build_section
        )

    def build_root(sections: Column) -> Column:
        return struct(
            _hash_node("text", sections["hash"]).alias("root"),
            sections.alias("sections"),
        )

    return _evaluate_once(
        _evaluate_once(
            transform(split(text_or_empty(text), "\n"), build_leaf), group_sections
        ),
        build_root,
    )


def merkle_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two trees' distinct paragraphs, weighted by character count.

    Equal roots short-circuit to 1. Trees with no paragraph in common score 0.
    """

    def get_leaf_keys(tree: Column) -> Column:
        paragraphs = flatten(tree["sections"]["paragraphs"])
        return transform(
            paragraphs, lambda leaf: concat_ws(" ", leaf["n_chars"], leaf["hash"])
        )

    def count_chars(keys: Column) -> Column:
        sizes = transform(keys, lambda key: substring_index(key, " ", 1).cast("bigint"))
        return aggregate(sizes, lit(0.0), lambda acc, size: acc + size)

    left, right = as_column(left), as_column(right)
    leaf_keys = get_leaf_keys(left), get_leaf_keys(right)
    similarity = count_chars(array_intersect(*leaf_keys)) / count_chars(
        array_union(*leaf_keys)
    )
    return when(left["root"] == right["root"], 1.0).otherwise(similarity)


def diff_paragraphs(old_docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Compute a paragraph-level diff between two versions of a corpus.

    Returns ``doc_id``, ``change``, ``section`` and ``line`` for each paragraph 'removed' from the
    old text or 'added' to the new one. Only documents with different roots are compared, and only
    their unmatched sections are expanded. A document whose paragraphs only changed order yields a
    single 'reordered' row. A document missing from one version is added or removed in full. Null
    text is treated as empty, and ids are handled as in :func:`deduplicate_by_id`.
    """
    old_trees, new_trees = (
        prepare_documents(docs).select("doc_id", merkle_tree().alias(change))
        for docs, change in ((old_docs, "removed"), (new_docs, "added"))
    )
    with ScratchSpace(old_docs.sparkSession) as scratch:
        roots_match = col("removed.root").eqNullSafe(col("added.root"))
        changed_docs = scratch.table(
            old_trees.join(new_trees, "doc_id", "full").where(~roots_match)
        )
        trees = changed_docs.unpivot("doc_id", ["removed", "added"], "change", "tree")
        section_cols = posexplode("tree.sections").alias("section", "branch")
        sections = trees.select("*", section_cols).select(
            "doc_id", "change", "section", "branch.*"
        )
        unmatched_sections = _find_unmatched_nodes(sections, "section")
        paragraphs = unmatched_sections.select(
            "doc_id", "change", "section", inline("paragraphs")
        )
        edits = _find_unmatched_nodes(paragraphs, "line").select(
            "doc_id", "change", "section", "line"
        )
        diff = changed_docs.select("doc_id").join(edits, "doc_id", "left")
        return materialize_table(diff.fillna({"change": "reordered"}))


def _find_unmatched_nodes(nodes: DataFrame, order_col: str) -> DataFrame:
    """Match nodes across the two versions by hash, in order, and return the unmatched ones."""
    hash_window = Window.partitionBy("doc_id", "hash")
    n_pairs = least(
        *(count_if(col("change") == c).over(hash_window) for c in ("removed", "added"))
    )
    occurrence = row_number().over(
        Window.partitionBy("doc_id", "hash", "change").orderBy(order_col)
    )
    return nodes.withColumn("spare", occurrence > n_pairs).where("spare")


def _hash_node(level: str, content: Column) -> Column:
    return sha2(concat_ws(":", lit(level), content), 256)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``; used directly in a lambda, it would run per element."""
    return get(transform(array(value), func), 0)
