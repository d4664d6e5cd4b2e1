"""Token counts of whole texts for a lower-casing word BPE.

Most words of a text are tokens by themselves. Loading the tokenizer proves once which
vocabulary strings encode alone as exactly one token; words among them count as one, and
only the remaining words are merged, in batches, by the tokenizer itself.

White space never reaches a token of this kind of vocabulary: it is dropped before merging,
and no rule looks across it. A text's count is therefore the sum of its words' counts.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Words remembered by a Python worker before it starts afresh; bounds its memory, not the result.
MEMO_WORDS = 400_000


class WordCounter:
    """Counts the tokens of a text word by word.

    ``whole`` holds the words proven to be one token; ``seen`` remembers merged words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        ends = [t[:-4] for t in self.tokenizer.get_vocab() if t.endswith("</w>")]
        plain = [t for t in ends if t.isascii() and t.isalpha()]
        self.whole = {w.encode(): 1 for w, n in zip(plain, self._merge(plain)) if n == 1}
        self.seen = dict(self.whole)

    def _merge(self, words: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; the words that are not known yet are merged together first."""
        words = [t.encode().split() for t in texts]  # bytes split at ASCII white space only
        seen = self.seen
        new = {w for ws in words for w in ws if w not in seen}
        if new:
            if len(seen) + len(new) > MEMO_WORDS:
                seen = self.seen = dict(self.whole)
                new = {w for ws in words for w in ws if w not in seen}
            new = list(new)
            seen.update(zip(new, self._merge([w.decode() for w in new])))
        return [sum(map(seen.__getitem__, ws)) for ws in words]


@lru_cache(maxsize=2)
def _counter(path: str) -> WordCounter:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordCounter(path)


def count_tokens(text, tokenizer_path: str):
    """Column of token counts of ``text`` (null counts as empty: 0 tokens)."""

    @pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter, out = _counter(tokenizer_path), []
        texts = texts.fillna("").tolist()
        for i in range(0, len(texts), 500):
            out += counter.count(texts[i:i + 500])
        return pd.Series(out, dtype="int64")

    return count(text)


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether it is longer than ``limit`` tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = F.coalesce("text", F.lit(""))
    return (spark.read.parquet(f"{sf_dir}/documents.parquet")
            .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count_tokens(text, path).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
