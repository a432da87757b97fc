"""Text corpus preprocessing for language-model training.

Each operator is a module of functions on DataFrames or columns:

- ``main_text`` extracts articles from web pages;
- ``quality_rules`` and ``quality_classifier`` detect low-quality documents;
- ``simhash`` and ``substring_dedup`` detect duplicate documents and passages, and ``merkle`` locates edits;
- ``tokenizer``, ``token_counts``, ``packing`` and ``sharding`` convert the filtered corpus into training input.

``queries`` applies these operators to the tables in a data directory.

Reporting functions return the document id plus their own output columns, and ignore all other input
columns. Functions that filter or rewrite documents return exactly the input columns. Extra input
columns can therefore have any name without causing a collision.
"""
