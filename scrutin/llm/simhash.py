"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint is the bitwise majority of the hashes of its word shingles. Two
fingerprints are linked when they differ in at most ``MAX_BITS`` bits; documents connected by
links form a group.

Finding the links is a self-join of a binary trie. Eight bytes with at most two differing
bits agree in at least six, so each fingerprint is filed under its 28 choices of six bytes.
Within one key only 16 bits are free: no group ever holds more than 65,536 fingerprints,
however many documents are copies of each other. A task walks the tries of its keys in pairs
of nodes, adding up differing bits, and drops a pair as soon as it exceeds the allowance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from scrutin.llm.graph import components
from scrutin.session import cut_lineage

MAX_BITS = 2
FREE_BYTES = list(combinations(range(8), MAX_BITS))  # the two bytes that a key leaves free
BATCH_ROWS = 200_000


def majority_hash(text: bytes, shingle: int) -> int:
    """Fingerprint of one text as an unsigned 64-bit number; 0 without words."""
    import xxhash

    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join
    grams = [joined(words)] if len(words) < shingle else map(joined, zip(*(words[i:] for i in range(shingle))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(g, 42) for g in grams], dtype="<u8")
    ones = np.zeros(64, dtype="int64")
    for part in range(0, len(hashes), 65_536):  # bounds the memory for very long texts
        ones += np.unpackbits(hashes[part:part + 65_536].view("u1").reshape(-1, 8), axis=1).sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > len(hashes)).view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Column with the fingerprint of ``text`` as a signed long (null and empty texts: 0)."""

    @pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([majority_hash(t, shingle) for t in texts], dtype="uint64").view("int64"))

    return simhash(F.coalesce(text.cast("binary"), F.lit(b"")))


def close_pairs(group: np.ndarray, free: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of values in the same group whose 16 free bits differ in 1 to ``max_bits`` places.

    ``group`` is a number per row and ``free`` its free bits; (group, free) pairs are distinct
    and sorted. A trie node is a prefix of (group, free); all groups descend together.
    """
    leaves = (group.astype("int64") << 16) + free.astype("int64")
    a = np.unique(group[1:][group[1:] == group[:-1]]).astype("int64")  # roots with two leaves at least
    b, bits = a, np.zeros(len(a), dtype="int8")
    for level in range(15, -1, -1):
        nodes = leaves >> level
        nodes = nodes[np.flatnonzero(np.diff(nodes, prepend=-1))]

        def there(x: np.ndarray, nodes=nodes) -> np.ndarray:
            at = np.minimum(np.searchsorted(nodes, x), len(nodes) - 1)
            return nodes[at] == x

        left, right = [], []
        cost = []
        for x, y in ((0, 0), (1, 1), (0, 1), (1, 0)):
            ok = bits + (x != y) <= max_bits
            if (x, y) == (1, 0):
                ok &= a != b  # a node with itself: its two halves meet once
            p, q, c = 2 * a[ok] + x, 2 * b[ok] + y, bits[ok] + (x != y)
            both = there(p)
            both[both] = there(q[both])
            left.append(p[both]), right.append(q[both]), cost.append(c[both])
        a, b, bits = np.concatenate(left), np.concatenate(right), np.concatenate(cost).astype("int8")
    apart = a != b
    return np.searchsorted(leaves, a[apart]), np.searchsorted(leaves, b[apart])


def forest(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """Smallest position connected to each of ``n`` positions by the links (i, j)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        after = root.copy()
        np.minimum.at(after, root[i], low)
        np.minimum.at(after, root[j], low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of the sorted (choice, key, fingerprint) rows of one task, as one tree per cluster and key."""
    masks = np.array([(0xFF << 8 * x) | (0xFF << 8 * y) for x, y in FREE_BYTES], dtype="uint64")
    shifts = np.array(FREE_BYTES, dtype="uint64") * np.uint64(8)

    def trees(choice: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        key = prints & ~masks[choice]
        free = ((prints >> shifts[choice, 0]) & np.uint64(255)) << np.uint64(8) | (prints >> shifts[choice, 1]) & np.uint64(255)
        order = np.lexsort((free, key, choice))
        choice, key, free, prints = choice[order], key[order], free[order], prints[order]
        group = np.cumsum(np.concatenate(([0], (key[1:] != key[:-1]) | (choice[1:] != choice[:-1])))).astype("int64")
        i, j = close_pairs(group, free)
        touched, at = np.unique(np.concatenate((i, j)), return_inverse=True)
        root = forest(at[:len(i)], at[len(i):], len(touched))
        child = root != np.arange(len(touched))
        prints = prints[touched].view("int64")
        return pd.DataFrame({"a": prints[child], "b": prints[root[child]]})

    held: list[pd.DataFrame] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= BATCH_ROWS:
            whole = pd.concat(held, ignore_index=True)
            last = (whole["choice"] == whole["choice"].iloc[-1]) & (whole["key"] == whole["key"].iloc[-1])
            done = whole[~last]  # the last key may go on in the next batch
            if len(done):
                yield trees(done["choice"].to_numpy("int64"), done["print"].to_numpy("int64").view("uint64"))
            held, rows = [whole[last]], int(last.sum())
    if rows:
        whole = pd.concat(held, ignore_index=True)
        yield trees(whole["choice"].to_numpy("int64"), whole["print"].to_numpy("int64").view("uint64"))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """(a, b) links that connect the distinct fingerprints in ``prints`` (column print) as all close pairs do."""
    masks = [(0xFF << 8 * x) | (0xFF << 8 * y) for x, y in FREE_BYTES]
    signed = [(~m + (1 << 63)) % (1 << 64) - (1 << 63) for m in masks]
    choices = F.array(*(F.struct(F.lit(i).alias("choice"), F.lit(m).cast("long").alias("mask")) for i, m in enumerate(signed)))
    keyed = (prints.select("print", F.inline(choices))
             .select("choice", F.col("print").bitwiseAND(F.col("mask")).alias("key"), "print"))
    return (keyed.repartition("choice", "key").sortWithinPartitions("choice", "key")
            .mapInPandas(_links, "a long, b long"))


def group_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    extra: list[Column] | None = None) -> DataFrame:
    """doc_id, print and component_id for every row of ``docs``, plus the ``extra`` columns.

    component_id is the smallest id reachable over links. Null and empty texts share the
    fingerprint 0. Repeated rows stay; rows without an id take part, and a group without any
    id has a null component_id.
    """
    rows = cut_lineage(docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle).alias("print"),
                                   *(extra or [])))
    prints = cut_lineage(rows.groupBy("print").agg(F.min("doc_id").alias("least")))
    roots = components(fingerprint_links(prints.select("print")))
    joined = (prints.join(roots, F.col("print") == F.col("node"), "left")
              .select("print", "least", F.coalesce("root", "print").alias("root")))
    best = joined.groupBy(F.col("root").alias("r")).agg(F.min("least").alias("component_id"))
    classes = joined.join(best, F.col("root") == F.col("r")).select(F.col("print").alias("p"), "component_id", "root")
    return rows.join(classes, F.col("print") == F.col("p")).drop("p")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` without near-duplicates: of each group the row with the smallest id stays, exactly once.

    Rows are told apart by id and a hash of all their columns; of rows equal in everything one stays.
    """
    row = F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns))
    grouped = group_documents(docs, id_col, text_col, shingle, [row.alias("_row")])
    kept = grouped.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("k"))
    kept = kept.select(F.col("k.doc_id").alias("_kept_id"), F.col("k._row").alias("_kept_row"))
    marked = docs.withColumn("_row", row)
    return (marked.join(kept, marked["_row"].eqNullSafe(kept["_kept_row"]) & marked[id_col].eqNullSafe(kept["_kept_id"]))
            .dropDuplicates(["_kept_row", "_kept_id"]).select(*(marked[c] for c in docs.columns)))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest doc_id of its group."""
    return (group_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))
