"""Corpus-wide deduplication of long passages using content-defined chunking.

A window is a sequence of ``min_words`` consecutive words. Chunks are short enough that every window contains one,
its anchor, whose boundaries do not depend on where the window occurs. A chunk's context is the windows it anchors.

1. Split the texts into chunks (see ``chunking``). A chunk with a unique digest cannot anchor a repeated window.
2. Among chunks with the same digest and context, remove all but the first, along with their contexts.
   This deduplicates the interior of every repeated passage using one row per chunk.
3. At passage boundaries and edits, identical chunks have different contexts. Compare one copy of each such context
   window by window to find the exact boundaries.

``key_filter`` excludes unique chunks and texts without duplicate passages from the joins.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm import arrays
from staycast.llm.chunking import Chunks, max_chunk_length
from staycast.llm.key_filter import split_by_bloom_filter
from staycast.llm.tasks import Columns, map_texts, stored, sanitize_text
from staycast.llm.texts import SLICE_BYTES, SPANS_TYPE, Spans, Texts
from staycast.sources.scratch import temp_scratch_dir

# The text hash distinguishes rows that share an id.
_TEXT_KEY = ["doc_id", "text_hash"]
_LOCATION_COLUMNS = [*_TEXT_KEY, "start", "words"]
_CONTENT_KEY = ["digest", "context"]
_SPAN_SCHEMA = (
    "digest long, context long, doc_id long, text_hash long, start int, words int"
)


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from each ``text`` exactly the words covered by a ``min_words``-word window that occurred earlier.

    Occurrences are ordered by ``doc_id``, then by start position. The first copy of a passage is kept, and a
    phrase repeated back to back is reduced to one copy. Words are compared without normalization, ignoring
    the whitespace between them. Raises ``ValueError`` if ``min_words`` is below nine.

    Adds ``removed_spans`` (code point offsets into the original text, end-exclusive) and ``removed_chars``,
    replacing existing columns with those names. The whitespace on one side of a passage is removed with it.

    Every row is returned; fully duplicated texts become empty and null texts stay null. Rows with a null id
    are not deduplicated. Rows with the same id and text count as one occurrence and get the same result.
    Different texts with the same id are ordered by hash. Long texts are processed whole, using about 30 times
    their size in memory. Empty input produces empty output.
    """
    max_chunk = max_chunk_length(min_words)
    # Pack the input columns into a struct to avoid name collisions in the joins.
    keyed_docs = docs.drop("removed_spans", "removed_chars").select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.struct("*").alias("row"),
    )
    texts_df = keyed_docs.select(
        *_TEXT_KEY, sanitize_text("row.text").alias("text")
    ).where(F.col("doc_id").isNotNull())

    with temp_scratch_dir(docs.sparkSession) as scratch_dir:
        repeated_spans = stored(
            _group_spans_by_text(
                _find_repeated_spans(texts_df, min_words, max_chunk, scratch_dir)
            )
        )
    candidate_docs, unchanged_docs = split_by_bloom_filter(
        keyed_docs, repeated_spans, _TEXT_KEY
    )

    @F.arrow_udf(f"text string, spans {SPANS_TYPE}")
    def remove_spans_udf(strings: pa.Array, word_spans: pa.Array) -> pa.Array:
        row_slices = arrays.iter_row_slices(Texts.of(strings).sizes, SLICE_BYTES)
        return pa.concat_arrays(
            [
                _remove_spans(Texts.of(strings[rows]), word_spans[rows])
                for rows in row_slices
            ]
        )

    text_with_repeats = F.when(
        F.col("stretches").isNotNull(), sanitize_text("row.text")
    )
    removed_chars = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        candidate_docs.join(repeated_spans, _TEXT_KEY, "left")
        .select(
            "row", F.inline(F.array(remove_spans_udf(text_with_repeats, "stretches")))
        )
        .select(
            F.col("row").withField("text", F.coalesce("text", "row.text")).alias("row"),
            "spans",
        )
        .unionByName(
            unchanged_docs.select("row", F.array().cast(SPANS_TYPE).alias("spans"))
        )
        .select(
            "row.*",
            F.col("spans").alias("removed_spans"),
            removed_chars.alias("removed_chars"),
        )
    )


def _find_repeated_spans(
    texts_df: DataFrame, min_words: int, max_chunk: int, scratch_dir: str
) -> DataFrame:
    """Return the locations of contexts and windows that duplicate an earlier occurrence."""
    chunks = stored(_extract_chunks(texts_df, min_words, max_chunk), scratch_dir)
    repeated_digests = stored(
        chunks.groupBy("digest").count().where("count > 1"), scratch_dir
    )
    candidates, _ = split_by_bloom_filter(chunks, repeated_digests, ["digest"])
    first_chunks = stored(
        stored(_find_first_occurrences(candidates), scratch_dir).join(
            repeated_digests, "digest"
        ),
        scratch_dir,
    )

    # If a context has fewer copies than its chunk, the chunk occurs in multiple contexts.
    variants = stored(
        _group_spans_by_text(
            first_chunks.where("copies < count").select("digest", "first.*")
        ),
        scratch_dir,
    )
    windows = stored(
        _extract_windows(
            split_by_bloom_filter(texts_df, variants, _TEXT_KEY)[0].join(
                variants, _TEXT_KEY
            ),
            min_words,
        ),
        scratch_dir,
    )
    first_windows = stored(
        _find_first_occurrences(windows).where("copies > 1"), scratch_dir
    )
    return _find_later_occurrences(candidates, first_chunks).union(
        _find_later_occurrences(windows, first_windows)
    )


def _extract_chunks(texts_df: DataFrame, min_words: int, max_chunk: int) -> DataFrame:
    """Return one row per anchor chunk, with its ``digest`` and the hash and location of its ``context``."""

    def extract_batch(batch: pa.RecordBatch, texts: Texts) -> Columns:
        chunks = Chunks.of(texts, max_chunk)
        window_starts = texts.window_starts(min_words)
        anchors, first_indices, window_counts = np.unique(
            chunks.anchors[window_starts], return_index=True, return_counts=True
        )
        return _build_span_columns(
            batch,
            texts,
            chunks.digests(anchors),
            window_starts[first_indices],
            window_counts + min_words - 1,
        )

    return map_texts(texts_df, extract_batch, _SPAN_SCHEMA)


def _extract_windows(texts_df: DataFrame, min_words: int) -> DataFrame:
    """Return one row per window in ``stretches``, with the anchor's digest and the window itself as the context."""

    def extract_batch(batch: pa.RecordBatch, texts: Texts) -> Columns:
        starts, lengths = _get_word_ranges(texts, batch["stretches"])
        window_counts = lengths - min_words + 1
        digests = np.repeat(
            batch["stretches"].flatten().field("digest").to_numpy(), window_counts
        )
        return _build_span_columns(
            batch,
            texts,
            digests,
            arrays.concat_ranges(starts, window_counts),
            np.full(len(digests), min_words),
        )

    return map_texts(texts_df, extract_batch, _SPAN_SCHEMA)


def _find_first_occurrences(spans_df: DataFrame) -> DataFrame:
    return spans_df.groupBy(*_CONTENT_KEY).agg(
        F.min(F.struct(*_LOCATION_COLUMNS)).alias("first"), F.count("*").alias("copies")
    )


def _find_later_occurrences(
    spans_df: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return the location of every occurrence after the first.

    The join key is unique on one side, so Spark can split skewed partitions on the other for very common passages.
    """
    duplicates = spans_df.join(first_occurrences.where("copies > 1"), _CONTENT_KEY)
    return duplicates.where(F.struct(*_LOCATION_COLUMNS) != F.col("first")).select(
        *_LOCATION_COLUMNS
    )


def _group_spans_by_text(spans_df: DataFrame) -> DataFrame:
    """Collect each text's distinct spans into ``stretches``.

    The array size is bounded by the text length, regardless of how many duplicate rows there are.
    """
    span_struct = F.struct(
        *(name for name in spans_df.columns if name not in _TEXT_KEY)
    )
    return spans_df.groupBy(*_TEXT_KEY).agg(
        F.collect_set(span_struct).alias("stretches")
    )


def _build_span_columns(
    batch: pa.RecordBatch,
    texts: Texts,
    digests: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> Columns:
    row_indices = texts.words.owners[starts]
    return {
        "digest": digests.view(np.int64),
        "context": texts.phrase_fingerprints(starts, starts + lengths).view(np.int64),
        **{name: batch[name].take(row_indices) for name in _TEXT_KEY},
        "start": starts - texts.words.offsets[row_indices],
        "words": lengths,
    }


def _get_word_ranges(
    texts: Texts, word_spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's starting word index within the batch and its length in words."""
    row_indices = arrays.offsets_to_row_indices(arrays.get_list_offsets(word_spans))
    flat_spans = word_spans.flatten()
    return (
        texts.words.offsets[row_indices] + flat_spans.field("start").to_numpy(),
        flat_spans.field("words").to_numpy(),
    )


def _remove_spans(texts: Texts, word_spans: pa.ListArray) -> pa.StructArray:
    """Return the deduplicated texts (null if unchanged) and the removed spans."""
    starts, lengths = _get_word_ranges(texts, word_spans)
    run_starts, run_ends = arrays.runs(
        arrays.range_mask(starts, starts + lengths, len(texts.words)),
        texts.words.offsets,
    )
    removed_spans = _include_adjacent_whitespace(texts, run_starts, run_ends - 1)

    keep_mask = ~arrays.range_mask(
        removed_spans.starts, removed_spans.ends, len(texts.data)
    )
    deduplicated = arrays.to_binary_array(
        texts.data[keep_mask], arrays.sizes_to_offsets(texts.count(keep_mask))
    ).cast(pa.string())
    changed_texts = pc.if_else(removed_spans.per_text > 0, deduplicated, None)
    return arrays.to_struct_array(
        text=changed_texts, spans=texts.span_lists(removed_spans)
    )


def _include_adjacent_whitespace(
    texts: Texts, first_words: np.ndarray, last_words: np.ndarray
) -> Spans:
    """Convert word ranges to byte spans that include trailing whitespace, or leading whitespace if they end a line."""
    words = texts.words
    row_indices = words.owners[first_words]
    starts_text = first_words == words.offsets[row_indices]
    ends_text = last_words + 1 == words.offsets[row_indices + 1]
    padded_starts = np.where(
        starts_text, texts.offsets[row_indices], words.ends[first_words - 1]
    )
    padded_ends = np.where(
        ends_text,
        texts.offsets[row_indices + 1],
        words.starts.take(last_words + 1, mode="clip"),
    )
    ends_line = ends_text | np.isin(
        texts.data.take(words.ends[last_words], mode="clip"), list(b"\r\n")
    )
    starts = np.where(ends_line, padded_starts, words.starts[first_words])
    return texts.spans(
        starts, np.where(ends_line & ~starts_text, words.ends[last_words], padded_ends)
    )
