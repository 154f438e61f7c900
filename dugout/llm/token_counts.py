"""Token counts of whole texts with a byte-level tokenizer, mostly without running it.

A text is cut into words, each with the white space before it.  The
tokenizer never joins tokens across such a cut.  Most words are strings of the
vocabulary that encode alone as one token, which is proved once for the whole
vocabulary; they count as one.  Only the rest go through the tokenizer's merges.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.tokens import WHITE, byte_level_tokens

#: Words besides the whole tokens whose counts a worker remembers at a time; about 100 bytes each.
REMEMBERED_WORDS = 1_000_000
#: Longer words aren't remembered.
LONGEST_REMEMBERED = 100
WORDS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")


def whole_tokens(tokenizer_path: str) -> list[str]:
    """The vocabulary strings that the tokenizer encodes, alone, as exactly one token.

    Strings that are no whole characters are left out: no text holds them alone.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    strings = []
    for token in byte_level_tokens(tokenizer):
        try:
            strings.append(token.decode())
        except UnicodeDecodeError:
            continue
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return [s for s, e in zip(strings, encoded) if len(e.ids) == 1]


class WordCounts(dict):
    """Number of tokens of each word: 1 for whole tokens, merged when first asked for otherwise."""

    def __init__(self, tokenizer_path: str, whole: Iterable[str]):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._whole = dict.fromkeys(whole, 1)
        super().__init__(self._whole)

    def __missing__(self, word: str) -> int:
        found = len(self._tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS + len(self._whole):
                self.clear()
                self.update(self._whole)
            self[word] = found
        return found

    def of_text(self, text: str) -> int:
        return sum(map(self.__getitem__, WORDS.findall(text)))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row of ``docs``.

    Counts are those of the tokenizer's own encoding without tokens added around
    the text; the strings of its special tokens count as these tokens.  A null
    text counts as empty, with 0 bytes and tokens.  ``over_limit`` marks texts
    of more than ``limit`` tokens.  Repeated rows are counted one by one, and
    columns other than ``doc_id`` and ``text`` play no part.
    """
    whole = whole_tokens(tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(tokenizer_path, whole)
        for batch in batches:
            tokens = [counts.of_text(t.as_py() or "") for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"]
            )

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    counted = docs.select(F.col("doc_id").cast("bigint"), n_bytes, "text").mapInArrow(
        count, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
