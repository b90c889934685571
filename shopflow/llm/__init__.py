"""Preparing text corpora for language-model training.

Each module holds one operation on tables of documents, pages, conversations or vectors:
``quality``, ``near_dup``, ``decontamination``, ``mixing`` and ``token_store`` make up the
corpus pipeline; ``language``, ``url_filter``, ``secret_scan``, ``chat``, ``topk``, ``lexical``, ``collocations`` and
``warc`` stand alone.
``queries`` applies them to the tables of a folder.
"""
