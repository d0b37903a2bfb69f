"""Exact token counting, with a fast path for single-token words."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cartpulse.llm.arrays import sizes_to_offsets
from cartpulse.llm.frames import map_slices, select_texts
from cartpulse.llm.vocabularies import ID_BYTES, CachingEncoder, read_vocabulary


def find_single_token_strings(tokenizer_path: str) -> list[str]:
    """Return the vocabulary strings that encode to exactly one token on their own.

    Vocabulary membership is not enough, because the merge order can make an entry unreachable.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    strings = pa.array(vocabulary.strings(), pa.string())
    return strings.filter(
        vocabulary.encode(strings).value_lengths().to_numpy() == 1
    ).to_pylist()


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes` (UTF-8) and `n_tokens`, excluding BOS and EOS tokens.

    Pre-tokens listed by `find_single_token_strings` count as one token; only the rest go through
    BPE merging. Runs in a single pass without a shuffle. Returns one row per input row, even if its
    id is null or duplicated. Null or empty texts have zero bytes and tokens, and long texts are
    never truncated. Empty input produces empty output.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    single_token_strings = pa.array(
        find_single_token_strings(tokenizer_path), pa.string()
    )

    def count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = CachingEncoder(vocabulary)
        for batch in batches:
            pre_tokens, offsets = vocabulary.pre_tokens(batch["text"])
            dict_array = pre_tokens.dictionary_encode()
            needs_bpe = ~pc.is_in(dict_array.dictionary, single_token_strings).to_numpy(
                zero_copy_only=False
            )
            counts = np.ones(len(needs_bpe), np.int64)
            token_ids = encoder.ids(dict_array.dictionary.filter(needs_bpe))
            counts[needs_bpe] = pc.binary_length(token_ids).to_numpy() // ID_BYTES
            totals = np.diff(
                sizes_to_offsets(counts[dict_array.indices.to_numpy()])[offsets]
            )
            yield [
                batch["doc_id"],
                pc.binary_length(batch["text"]).fill_null(0),
                totals,
            ]

    return map_slices(
        select_texts(docs),
        count_batch_tokens,
        "doc_id long, n_bytes long, n_tokens long",
    )
