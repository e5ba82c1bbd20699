"""Count BPE tokens without materializing them: a pre-token's count is its byte length minus the number of merges."""

from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

from staycast.llm import arrays
from staycast.llm.merging import apply_bpe_merges
from staycast.llm.pretokens import PretokenCache, find_pretoken_starts
from staycast.llm.tasks import Columns, with_text_columns
from staycast.llm.texts import Texts
from staycast.llm.vocabularies import TokenizerDefinition


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each ``text``, using the BPE merges in a tokenizer's ``.json`` file.

    BOS and EOS tokens are not added, and a special token appearing in the text counts as one token.
    Null and empty texts have zero tokens. Rows are processed independently in one pass without a shuffle,
    so duplicates are preserved and empty input produces empty output. Long texts are processed whole, in one task.
    Existing ``n_bytes`` and ``n_tokens`` columns are replaced.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(TokenizerDefinition.read(tokenizer_path))
    )
    return with_text_columns(
        docs,
        lambda texts: broadcast_counter.value.count(texts),
        "n_bytes long, n_tokens long",
    )


class TokenCounter:
    """Counts tokens in text batches. When broadcast, its cache is reused across tasks."""

    def __init__(self, definition: TokenizerDefinition):
        self._definition = definition

    def count(self, texts: Texts) -> Columns:
        starts = find_pretoken_starts(texts, self._definition.special_tokens)
        counts = self._counts.look_up(texts, starts, pa.int64()).to_numpy()
        return {
            "n_bytes": texts.sizes,
            "n_tokens": arrays.sum_rows(counts, starts.searchsorted(texts.offsets)),
        }

    @cached_property
    def _counts(self) -> PretokenCache:
        get_rank = self._definition.pair_ranks().get
        special_tokens = frozenset(self._definition.special_tokens)

        def count_pretoken(pretoken: bytes) -> int:
            if pretoken in special_tokens:
                return 1
            num_merges, _ = apply_bpe_merges(pretoken, get_rank)
            return len(pretoken) - num_merges

        return PretokenCache(count_pretoken)
