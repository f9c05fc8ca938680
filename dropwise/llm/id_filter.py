"""A Bloom filter on document ids that prunes non-matching rows before a join's shuffle.

Deduplication affects a minority of documents, but a plain join on `doc_id` shuffles and sorts every text. The filter
is evaluated in the JVM at scan time. Each id sets four bits in one 64-bit word, so a membership test reads one word.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from dropwise.llm.arrays import to_list_array

MAX_IDS = 2**25

_IDS_PER_WORD = 8


def may_be_among(ids: DataFrame, max_ids: int = MAX_IDS) -> Column:
    """Build a predicate that tests whether `doc_id` is in the stored table `ids`, with about 3% false positives.

    The predicate is never null, so every row satisfies either it or its negation. The filter uses one byte per id and
    is sent to all executors. Above `max_ids`, no filter is built and the predicate is always true, so the downstream
    join does all the filtering and results are unchanged.
    """
    num_ids = ids.count()
    if num_ids > max_ids:
        return lit(True)
    words = np.zeros(num_ids // _IDS_PER_WORD + 1, np.int64)
    word_idx, mask = _word_index_and_mask(len(words))
    nonzero_words = (
        ids.groupBy(word_idx.alias("place")).agg(bit_or(mask).alias("bits")).toArrow()
    )
    words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bloom_df = ids.sparkSession.createDataFrame(
        pa.table({"words": to_list_array(np.array([0, len(words)]), words)})
    )
    return get(bloom_df.scalar(), word_idx).bitwiseAND(mask) == mask


def _word_index_and_mask(num_words: int) -> tuple[Column, Column]:
    """Derive the word index from the high 40 bits of the `doc_id` hash, and the bit mask from the low 24."""
    id_hash = xxhash64(col("doc_id").cast("long"))
    one = lit(1).cast("long")
    positions = (
        shiftright(id_hash, shift).bitwiseAND(63).cast("int")
        for shift in range(0, 24, 6)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", one, position) for position in positions),
    )
    return (shiftrightunsigned(id_hash, 24) % num_words).cast("int"), mask
