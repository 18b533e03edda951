"""Corpus operators for language-model training data: quality rules, near-duplicate removal,
benchmark decontamination, personal data, secrets, WARC archives, page text, chat examples,
language-model scores, sequence packing, repeated lines, spelling variants and vector codes.

Each module holds one operator with a general interface, followed by the job that applies it
to a folder of tables, ``(spark, root) -> DataFrame``.
"""
