"""Remove passages that appear in an earlier document, using backward search over sharded FM-indexes.

Searching every shard for every document would be quadratic. Instead, :mod:`tierforge.llm.windows` routes each
document segment to the only shard that can contain its duplicates. Each shard indexes its distinct segments, computes
their matching statistics against the index, and reports the matches that meet the length threshold.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tierforge.llm.batches import lengths_to_offsets, concat_ranges
from tierforge.llm.fm_index import FMIndex
from tierforge.llm.frames import unpack_columns, to_utf8_bytes
from tierforge.llm.windows import WindowSearchConfig, merge_spans, with_repeats

_SHARD_BYTES = 4 * 2**20
_WORD_AND_SPACE_PATTERN = re.compile(rb"\S+\s*")
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_REMOVAL_RESULT_TYPE = pa.struct([("removed", _SPANS_TYPE), ("kept", pa.binary())])


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode words as positive integers, terminating each text with 0. Return the symbols and the text offsets."""
    # Every word is followed by a space, so splitting leaves one empty token at the end of each text.
    tokens = pc.split_pattern(texts, " ")
    symbols = tokens.flatten().dictionary_encode().indices.to_numpy() + 1
    offsets = tokens.offsets.to_numpy()
    symbols[offsets[1:] - 1] = 0
    return symbols, offsets


def _flag_seen_windows(
    index: FMIndex,
    symbols: np.ndarray,
    starts: np.ndarray,
    n_windows: np.ndarray,
    doc_ranks: np.ndarray,
    size: int,
) -> np.ndarray:
    """Flag each window of each segment that also appears in an earlier document.

    The search alternates between the last and the first unresolved window. A long match resolves every window inside
    it, and a short match rules out every window that contains both the match and the mismatched word.
    """
    offsets = lengths_to_offsets(n_windows)
    seen = np.zeros(offsets[-1], bool)
    lower = np.zeros_like(n_windows)
    upper = n_windows.copy()
    from_end = True
    while (active := np.flatnonzero(lower < upper)).size:
        base = starts[active]
        positions = upper[active] - 1 if from_end else lower[active]
        lengths = index.matching_statistics(
            symbols, base + lower[active], base + positions + size, doc_ranks[active]
        )
        match_starts = positions + size - lengths
        seen[
            concat_ranges(
                offsets[active] + match_starts, np.maximum(lengths - size + 1, 0)
            )
        ] = True
        if from_end:
            upper[active] = np.minimum(match_starts, positions)
        else:
            lower[active] = np.maximum(match_starts, positions + 1)
        from_end = not from_end
    return seen


def _match_windows(shard: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the windows that appear in an earlier document of the shard, and its complement."""
    texts = shard["text"].dictionary_encode()
    text_ids = texts.indices.to_numpy()
    doc_ranks = np.unique(shard["doc"].to_numpy(), return_inverse=True)[1].astype(
        np.int32
    )
    min_doc_ranks = np.full(len(texts.dictionary), len(doc_ranks), np.int32)
    np.minimum.at(min_doc_ranks, text_ids, doc_ranks)
    symbols, text_offsets = _encode_words(texts.dictionary)
    index = FMIndex(symbols, np.repeat(min_doc_ranks, np.diff(text_offsets)))

    # A segment has the same matches in every document after its first, so search one and reuse the result.
    dedup_keys = 2 * text_ids + (doc_ranks > min_doc_ranks[text_ids])
    _, unique_rows, inverse = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    n_windows = shard["size"].to_numpy() - size + 1
    seen = _flag_seen_windows(
        index,
        symbols,
        text_offsets[text_ids[unique_rows]],
        n_windows[unique_rows],
        doc_ranks[unique_rows],
        size,
    )
    repeated = seen[
        concat_ranges(lengths_to_offsets(n_windows[unique_rows])[inverse], n_windows)
    ]
    return repeated, ~repeated


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    def remove_words(text: bytes, starts: list[int], ends: list[int]) -> tuple:
        words = _WORD_AND_SPACE_PATTERN.findall(text)
        kept_parts = [
            b"".join(words[start:end])
            for start, end in zip([0, *ends], [*starts, len(words)])
        ]
        return list(zip(starts, ends)), b"".join(
            [text[: len(text) - len(text.lstrip())], *kept_parts]
        )

    rows = zip(texts, repeats)
    return pa.array(
        [
            remove_words(text.as_py(), *merge_spans(spans)) if spans.is_valid else None
            for text, spans in rows
        ],
        _REMOVAL_RESULT_TYPE,
    )


def remove_copied_words(
    docs: DataFrame,
    min_words: int = 13,
    key: str = "doc_id",
    text: str = "text",
    lane_documents: int = 2048,
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. The first document containing a passage
    keeps all its occurrences. Adds ``removed``, the maximal spans as ``start`` and ``end`` word indices, and
    ``kept_text``, the text without those words and their trailing whitespace.

    Null texts are treated as empty, and texts may be of any length. Rows with the same id are not deduplicated against
    each other, and a null id sorts last. A shard receives at most about ``lane_documents`` documents sharing a passage.
    """
    config = WindowSearchConfig(
        min_words,
        True,
        min_words - min_words // 3,
        lane_documents,
        _SHARD_BYTES,
        _match_windows,
    )
    original_text = to_utf8_bytes(F.col("row")[text])
    # Texts without repeats stay in the JVM. A deterministic UDF would be evaluated again for a downstream filter.
    remove_spans_udf = F.arrow_udf(
        _remove_spans, from_arrow_type(_REMOVAL_RESULT_TYPE)
    ).asNondeterministic()
    removal_result = remove_spans_udf(
        F.when(F.col("repeats").isNotNull(), original_text), "repeats"
    )
    return unpack_columns(
        with_repeats(docs, key, text, config).withColumn("cut", removal_result),
        removed=F.coalesce("cut.removed", F.array()),
        kept_text=F.coalesce("cut.kept", original_text).cast("string"),
    )
