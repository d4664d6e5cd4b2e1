"""Token counts, packing and sharding against plain recomputation."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scrutin.llm import packing, sharding, token_counts


def test_counts_equal_the_tokenizer(docs, texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    extra = ["I'm <|endoftext|> don't!!", "x<|startoftext|>y 12345", "é ́ a b", "ΑΣ ΟΔΟΣ İstanbul"]
    known = Tokenizer.from_file(path)
    assert token_counts.WordCounter(path).count(extra) == [len(known.encode(t, add_special_tokens=False)) for t in extra]
    got = docs.select("doc_id", "text", token_counts.count_tokens(F.col("text"), path).alias("n")).collect()
    assert Counter((r[0], r[2]) for r in got) == Counter((i, len(known.encode(t or "", add_special_tokens=False))) for i, t in texts)


def test_packing_round_trip(docs, texts, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path).collect()
    whole = {t: np.array([*known.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for _, t in texts}
    expected = Counter()
    for i, t in texts:
        for k, (start, n) in enumerate(packing.cut(whole[t], 1024)):
            assert n <= 1024 and (k == 0 or n == 1024)
            expected[i, k, start, n, zlib.crc32(whole[t][start:start + n].tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in rows) == expected
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(places) <= 1.05 * sum(r["length"] for r in rows) / 1024 + 1
    assert packing.pack_documents(no_docs, path).count() == 0


def test_special_strings_keep_their_id(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    for text in ("a <|endoftext|> b", "  two  spaces \n\n", "it's 12 €", "\x00\x7f"):
        assert packing.token_ids(text, path, 2).tolist() == [*known.encode(text, add_special_tokens=False).ids, 2]


def test_every_capacity_holds():
    cap = packing.Capacity(tokens=100, documents=3, attention=4000)
    sequences = defaultdict(list)
    histogram = {60: 7, 40: 9, 30: 20, 5: 50, 1: 11}
    ranks = defaultdict(list)
    for length, first, count, sequence, offset in packing.plan(histogram, cap):
        ranks[length] += range(first, first + count)
        for k in range(count):
            sequences[sequence + k].append((offset, length))
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in histogram.items()}
    for held in sequences.values():
        assert len(held) <= 3 and sum(n for _, n in held) <= 100 and sum(n * n for _, n in held) <= 4000
        assert sorted(o for o, _ in held) == np.cumsum([0] + [n for _, n in sorted(held)])[:-1].tolist()


def test_shards_are_even_and_gapless(docs, texts, no_docs, spark):
    rows = sharding.shard_by_bytes(docs, 3).collect()
    assert Counter(r[:3] for r in map(tuple, rows)) == Counter(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts)
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_by_bytes(no_docs, 3).count() == 0
    # one text holds most rows: its copies are divided, the rest stay together
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 > 0, "copy").otherwise(F.sha1(F.col("id").cast("string"))).alias("text"))
    sizes = [r["s"] for r in sharding.shard_by_bytes(many, 8).groupBy("shard").agg(F.sum("size").alias("s")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.06 * min(sizes)


def test_endless_white_space(tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    for text in ("a" + " " * 2_000_000 + "b", "\n" * 1_500_000):
        ids = packing.token_ids(text, path, 2)
        assert ids[:-1].tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids and ids[-1] == 2
