"""Best-fit packing of tokenised documents into fixed-length training sequences.

A sequence has several capacities at once: tokens, documents and attention cost (the sum of
squared piece lengths). What a piece takes of each depends on its length alone, so pieces of
one length are interchangeable: the packing is decided on the histogram of lengths (at most
one row per length, however large the corpus), and Spark then deals the pieces of each
length to the places planned for it.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from scrutin.llm.numbering import number_in_groups
from scrutin.session import cut_lineage

PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Capacity:
    """Limits of one sequence, and the weight of each in choosing a sequence.

    With these defaults tokens always run out first: a piece has at least one, and squared lengths
    that add up to 1,024 tokens stay within 1,024 squared. Lower limits bind, at the price of more
    sequences: on documents to bound how many are mixed, on attention to even out the work.
    """

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.01, 0.1)


@lru_cache(maxsize=2)
def byte_encoder(path: str):
    """An encoder with the ids of a byte-level BPE file, its special strings included.

    The file writes bytes as printable characters; ids follow the order of the merges, which
    is all that the faster encoder needs.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def steady_encoder(path: str):
    """The same encoder from the tokenizers library: slower, but with no limit on a run of white space."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def token_ids(text: str, path: str, end_id: int) -> np.ndarray:
    """Ids of one text, closed by ``end_id``."""
    try:
        ids = byte_encoder(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # about a million white-space characters in a row exceed its pattern's stack
        ids = np.array(steady_encoder(path).encode(text, add_special_tokens=False).ids)
    return np.append(ids.astype("<u4"), np.uint32(end_id)).astype("<u4")


def cut(ids: np.ndarray, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a first one that may be shorter."""
    first = len(ids) % size or size
    edges = [0, *range(first, len(ids) + 1, size)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def document_pieces(docs: DataFrame, tokenizer_path: str, size: int = 1024, end_id: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: doc_id, piece, start, length and the CRC-32 of its ids (null text: empty)."""

    @pandas_udf(PIECES)
    def pieces(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            ids = token_ids(t, tokenizer_path, end_id)
            out.append([{"piece": i, "start": s, "length": n, "ids_crc32": zlib.crc32(ids[s:s + n].tobytes())}
                        for i, (s, n) in enumerate(cut(ids, size))])
        return pd.Series(out)

    return (docs.select(F.col(id_col).alias("doc_id"), pieces(F.coalesce(F.col(text_col), F.lit(""))).alias("p"))
            .select("doc_id", F.inline("p")))


def plan(histogram: dict[int, int], cap: Capacity) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, count, first sequence, offset).

    Longest first. ``groups`` holds sequences that are filled alike, as [first sequence,
    count, tokens left, documents left, attention left]. Pieces go to the group with the
    smallest weighted residual norm after placing, among those where every capacity
    suffices; when none does, new sequences open. A group that is used in part is split.
    """
    scale = [w / c for w, c in zip(cap.weights, (cap.tokens, cap.documents, cap.attention))]
    groups: list[list[int]] = []
    runs, opened = [], 0
    for length in sorted(histogram, reverse=True):
        need = (length, 1, length * length)
        if need[0] > cap.tokens or need[1] > cap.documents or need[2] > cap.attention:
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        rank, left = 0, histogram[length]
        while left:
            fits = [g for g in groups if all(r >= n for r, n in zip(g[2:], need))]
            if fits:
                best = min(fits, key=lambda g: (sum((s * (r - n)) ** 2 for s, r, n in zip(scale, g[2:], need)), g[0]))
            else:
                each = min(cap.tokens // length, cap.documents, cap.attention // (length * length))
                best = [opened, math.ceil(left / each), cap.tokens, cap.documents, cap.attention]
                opened += best[1]
                groups.append(best)
            used = min(left, best[1])
            if used < best[1]:
                groups.append([best[0] + used, best[1] - used, *best[2:]])
                best[1] = used
            runs.append((length, rank, used, best[0], cap.tokens - best[2]))
            best[2:] = [r - n for r, n in zip(best[2:], need)]
            if not best[2] or not best[3]:
                groups.remove(best)
            rank, left = rank + used, left - used
    return runs


def pack(pieces: DataFrame, cap: Capacity = Capacity()) -> DataFrame:
    """Add sequence_id and offset to stored ``pieces`` (columns doc_id, piece, length and any others).

    No piece is dropped or cut, repeated rows get places of their own, and an empty table
    stays empty. Offsets in a sequence are gapless from 0.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = sorted(plan(counts, cap))
    length, first, _, sequence, offset = np.array(runs or [(0,) * 5], dtype="int64").T
    keys = (length << 48) + first  # ranks stay below 2^48

    @pandas_udf("struct<sequence_id:long,offset:long>")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (lengths.to_numpy("int64") << 48) + ranks.to_numpy("int64"), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + ranks.to_numpy("int64") - first[at], "offset": offset[at]})

    ranked = number_in_groups(pieces, "length", F.xxhash64("doc_id", "piece"), [F.col("doc_id"), F.col("piece")], "_place")
    return (ranked.withColumn("_at", place("length", "_place"))
            .select(*pieces.columns, "_at.sequence_id", "_at.offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenise, cut and pack ``docs``; one row per piece with its place."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(cut_lineage(document_pieces(docs, path)))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 1,024 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
