"""Text corpus preprocessing for language model training.

Documents are rows with an integer ``doc_id`` and a ``text``; null text is treated as empty.
Per-document operators process every row, including duplicates and rows with a null id.
Cross-document operators require unique ids, so they read their input through
:func:`demandlab.llm.corpus.deduplicate_by_id`. Output columns overwrite same-named input columns.
"""
