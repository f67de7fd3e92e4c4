"""Operators that turn a raw text corpus into training data for language models.

They filter documents (`toxicity`, `quality_rules`, `quality_ranker`), deduplicate content (`exact_dedup`,
`boilerplate`, `jaccard_join`), tokenize and pack sequences (`bpe`, `packing`), and write the output (`warc`,
`token_store`). The rest of the library does not depend on this package.
"""
