"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``,
``text`` and whatever other columns it has) and can be used on its own;
``queries`` applies them to a folder of tables.  Work files go to the shared
folder named by ``spark.checkpoint.dir``.

* ``languages``         language of every document
* ``near_duplicates``   groups of documents that share most of their text
* ``exact_duplicates``  groups of documents with equal text
* ``embeddings``        groups of similar embedding vectors
* ``conversation_trie`` beginnings that conversations share
* ``filter_audit``      what quality filters remove, by their order
* ``passages``          passages that several documents share
* ``contamination``     documents that quote benchmark items
* ``licences``          licence statements in documents
* ``toxicity``          insults, also disguised ones
* ``mixing``            training order and repeats by source weight
* ``token_counts``      tokens per document, counted once per distinct text
* ``token_files``       token ids in compressed, searchable files
"""
