"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (or conversations):

* ``languages``        language identification with hyperdimensional n-gram profiles
* ``quality_rules``    rule filters whose thresholds follow quantile sketches of the corpus
* ``repeated_text``    removal of word passages that occur more than once
* ``near_duplicates``  groups of documents with nearly the same word shingles
* ``contamination``    documents that hold benchmark passages, edits included
* ``personal_data``    spans of personal data, found by weak supervision
* ``byte_bpe``         byte-level BPE encoding and decoding
* ``token_counts``     exact token counts, very long texts in overlapping chunks
* ``quality_model``    a learned quality score
* ``chat_format``      conversations as training text, proven readable again
* ``vector_codes``     embeddings as short codes of codebook entries, in exact integer arithmetic
* ``token_files``      token ids in flat binary files that training jobs map into memory
* ``ranked_search``    the documents that match each of many queries best

``jobs`` runs each of them over a folder of Parquet tables.
"""
