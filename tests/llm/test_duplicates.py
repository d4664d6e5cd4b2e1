"""Near-duplicate groups and benchmark matches against brute force."""

from collections import Counter, defaultdict

import numpy as np
import xxhash

from scrutin.llm import decontamination, graph, simhash
from tests.llm.conftest import sentence


def slow_print(text: str | None) -> int:
    words = [w for w in (text or "").encode().lower().split()]
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints: list[int]) -> dict[int, int]:
    left, root = set(prints), {}
    while left:
        todo = [start := left.pop()]
        while todo:
            x = todo.pop()
            root[x] = start
            near = {y for y in left if (x ^ y).bit_count() <= 2}
            left -= near
            todo += near
    return root


def test_groups_equal_brute_force(docs, texts, no_docs):
    prints = [slow_print(t) for _, t in texts]
    roots = slow_groups(prints)
    least = defaultdict(list)
    for (i, _), p in zip(texts, prints):
        least[roots[p]] += [i] if i is not None else []
    expected = Counter((i, p, min(least[roots[p]], default=None)) for (i, _), p in zip(texts, prints))
    got = simhash.group_documents(docs).select("doc_id", "print", "component_id").collect()
    assert Counter((r[0], r[1] % 2**64, r[2]) for r in got) == expected
    assert simhash.group_documents(no_docs).count() == 0


def test_one_row_of_each_group_stays(docs, texts, no_docs):
    kept = simhash.keep_one_per_group(docs)
    roots = slow_groups([slow_print(t) for _, t in texts])
    assert kept.columns == docs.columns
    assert Counter(roots[slow_print(r["text"])] for r in kept.collect()) == Counter(set(roots.values()))
    assert simhash.keep_one_per_group(no_docs).count() == 0


def test_trie_finds_all_close_pairs():
    rng = np.random.default_rng(3)
    rows = sorted({(int(g), int(f)) for g, f in zip(rng.integers(0, 5, 900), rng.integers(0, 2**11, 900) * 7 % 65_536)})
    group, free = np.array(rows).T
    i, j = simhash.close_pairs(group, free)
    expected = {(a, b) for a in range(len(rows)) for b in range(a + 1, len(rows))
                if rows[a][0] == rows[b][0] and (rows[a][1] ^ rows[b][1]).bit_count() <= 2}
    assert {(min(p), max(p)) for p in zip(i.tolist(), j.tolist())} == expected and len(i) == len(expected)


def test_components_of_a_chain_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    got = dict(map(tuple, graph.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 50)}, 201: 200, 202: 200}


def test_benchmark_passages_are_found_exact_and_edited(spark, docs, no_docs):
    item = sentence(500, 40)
    words = item.split()
    edited = " ".join(w for k, w in enumerate(words) if k % 9)  # every ninth word is missing
    changed = " ".join("zzz" if k % 10 == 4 else w for k, w in enumerate(words))
    rows = [(1, sentence(1, 200) + " " + item + " " + sentence(2, 50)), (2, sentence(3) + " " + edited), (3, changed.upper() + "!"),
            (4, sentence(4, 300)), (5, None), (6, " ".join(words[:8])), (7, (item + "\n") * 3)]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "two words"), (10, sentence(501, 30))], "item_id long, text string")
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string")
    found = {r["doc_id"]: r["m"] for r in table.select("doc_id", decontamination.benchmark_matches(table, bench).alias("m")).collect()}
    assert {i: [m["item_id"] for m in ms] for i, ms in found.items()} == {1: [7], 2: [7], 3: [7], 4: [], 5: [], 6: [], 7: [7]}
    assert (found[1][0]["score"], found[1][0]["first_word"], found[1][0]["last_word"]) == (1.0, 200, 239)
    assert sorted(r["doc_id"] for r in decontamination.without_benchmark(table, bench).collect()) == [4, 5, 6]
    assert decontamination.without_benchmark(no_docs, bench).count() == 0
    assert decontamination.without_benchmark(table, bench.limit(0)).count() == len(rows)


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(5)
    for _ in range(60):
        a, b = rng.integers(0, 4, rng.integers(3, 9)), rng.integers(0, 4, rng.integers(1, 15))
        table = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                table[i, j] = max(0, table[i - 1, j - 1] + (2 if x == y else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
        assert decontamination.align(a, b)[0] == table.max() / (2 * len(a))
