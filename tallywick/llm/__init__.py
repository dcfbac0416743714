"""Preprocessing that turns a raw corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Additional columns
may have any name.

* Filtering: ``url_filter``, ``language_id``, ``quality_rules`` and ``quality_classifier``.
* Deduplication: ``line_dedup``, ``near_dedup`` and ``embedding_dedup``.
* Dataset assembly: ``mixing``, ``packing`` and ``sharding``.

``queries`` applies each operator to a directory of tables. The rest of the library does not depend
on this package.
"""
