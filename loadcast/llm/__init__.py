"""Operators that prepare text for language-model training.

Each module holds one operator and the job that applies it to the tables:

* ``quality``        -- byte-level convolutional quality classifier
* ``simhash``        -- SimHash near-duplicates by tiled exact comparison
* ``repeats``        -- repeated passages by sparse suffix arrays
* ``benchmarks``     -- benchmark passages in documents by q-gram filtering
* ``pieces``         -- offset-preserving SentencePiece encoding and decoding
* ``ngrams``         -- Kneser-Ney language-model scores
* ``vectors``        -- embedding near-duplicates by PCA-ordered tiles
* ``warc``           -- WARC archives with segmented and chunked records
* ``token_files``    -- token ids in compressed binary files
* ``url_lists``      -- dated URL lists applied at fetch time
* ``negatives``      -- hard negatives by exact integer products
* ``chats``          -- chat logs folded into conversations and rendered for training
* ``lexical``        -- ranked lexical search by classes of documents

Task functions are shipped to the executors by value, so executors need
numpy, pyarrow and the tokenizer libraries, but not this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
