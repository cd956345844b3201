"""Preparation of text corpora for language-model training.

Each module holds one operator: a function from DataFrame to DataFrame with its
own parameters, and a ``*_report`` function of (spark, data_dir) that applies
it to the whole ``documents`` (or ``conversations``) table.

quality          line-level conditional random field, document quality scores
line_dedup       boilerplate lines shared by many sites
near_dup         near-duplicate documents by an LSH forest
decontaminate    benchmark items that occur in documents
byte_pairs       byte-level BPE encoding and decoding
licenses         licence notices by positional rare words
chat_format      chat templates with a verified round trip
search           exact BM25 top-k search
repeats          long byte strings that repeat anywhere in the corpus
token_counts     token counts by a finite-state transducer
filter_audit     what each filter removes in every order of the filters
vector_codes     short codes for vectors by integer codebooks
nearest_vectors  nearest neighbours by cross-polytope hashing
"""
