"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the job that runs it over a folder of tables:

* ``ngram_join``     documents linked by shingle overlap (parity sketches)
* ``language``       language of each document
* ``secret_scan``    credentials in texts
* ``line_crf``       document quality from labelled lines
* ``line_rules``     quality rules and lines repeated across one host's documents
* ``sharding``       shards of near-equal size
* ``line_dedup``     lines that repeat, also with a few edits
* ``decontaminate``  benchmark items in documents, also with other numbers and names
* ``packing``        token sequences of near-equal length
* ``disclosure``     personal data and the terms that give it away
* ``source_mix``     sources mixed to target weights
* ``hard_negatives`` close vectors of other labels
* ``token_alignment`` tokens of two tokenizers over the same bytes

``text_hash``, ``linking`` and ``labelled`` are shared by them.
Operators read only the columns they name (``doc_id`` and ``text`` unless said otherwise); other columns of the
input, whatever their names, do not reach the result.
"""
