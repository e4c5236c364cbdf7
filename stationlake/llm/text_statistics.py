"""Word-level text statistics for the quality rules and the quality classifier."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from stationlake.llm.arrays import split_words, iter_text_blocks

REPEAT_WINDOW = 3
_BLOCK_BYTES = 256 << 10
_COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_top_word",
    "n_repeat_words",
)


def word_statistics(text: Column | str) -> Column:
    """Return a struct of exact, case-sensitive counts, all zero if the text is null or has no words.

    The fields are ``n_words``, ``word_chars`` (total code points in words), ``n_distinct_words``,
    ``n_top_word`` (occurrences of the most frequent word) and ``n_repeat_words`` (words covered by
    trigrams that occur more than once).
    """

    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_count(block) for _, block in iter_text_blocks(texts, _BLOCK_BYTES)]
        )

    fields = ", ".join(f"{name}: bigint" for name in _COUNT_FIELDS)
    return arrow_udf(compute_statistics, f"struct<{fields}>")(text)


def _count(texts: pa.Array) -> pa.Array:
    text_indices, codes, vocabulary = split_words(texts)

    def count_per_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)).astype(np.int64)

    # Assign ids per (word, text) pair so that n-grams only match within the same text.
    word_ids, word_text_pairs = pd.factorize(
        codes.astype(np.int64) * len(texts) + text_indices
    )
    ngram_ids = word_ids
    for offset in range(1, REPEAT_WINDOW):
        ngram_ids, _ = pd.factorize(
            ngram_ids[:-1] * len(word_text_pairs) + word_ids[offset:]
        )
    is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
    in_repeated_ngram = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeated_ngram[offset : offset + len(is_repeated)] |= is_repeated

    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, word_text_pairs % len(texts), np.bincount(word_ids))
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[codes]
    counts = (
        count_per_text(text_indices),
        count_per_text(text_indices, word_lengths),
        count_per_text(word_text_pairs % len(texts)),
        top_word_counts,
        count_per_text(text_indices[in_repeated_ngram]),
    )
    return pa.StructArray.from_arrays(counts, _COUNT_FIELDS)
