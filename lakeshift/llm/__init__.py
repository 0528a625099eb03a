"""Operations for preparing language-model training data, written as Spark jobs.

Each module holds one operator over DataFrames and the `*_job(spark, tables_folder)` function
that applies it to the Parquet tables of a folder:

* `embedding_dedup`: vectors with near-equal direction, found through spherical-cap filters
* `text_dedup`: documents with near-equal word shingles, found through bottom-k sketches
* `sharding`: constant-time placement of keys on shards through a permutation-filled table
* `toxicity`: toxic spans tagged by a linear-chain conditional random field
* `page_text`: main text of web pages by container paths their hosts agree on
* `subwords`: subword encoding with seeded merge-dropout, and lossless decoding
* `token_files`: flat token-id files with 64-bit document offsets
* `licenses`: licence notices by a positional index of rare words
* `decontamination`: benchmark items inside documents
* `languages`: language identification from text, declared language, address and host
* `collocations`: phrases whose words stand together more often than chance has it
* `source_divergence`: how far sources differ in their words, and each one's typical terms
* `source_mixing`: documents repeated so that their sources reach target weights

`arrays` and `tables` hold what several of them share.
"""
