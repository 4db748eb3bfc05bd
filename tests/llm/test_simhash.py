"""SimHash groups against direct comparison of all fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from linkgraph.llm.simhash import fingerprint, first_of_each_group, link_within_keys, simhash_groups

SCHEMA = "text string, doc_id long, component_id string, bits string"


def _slow_fingerprint(text: str | None, n: int) -> int:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words, word = [], ""
    for c in low + " ":
        if c in " \t\n\x0b\x0c\r":
            words += [word] * bool(word)
            word = ""
        else:
            word += c
    if not words:
        return 0
    grams = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _slow_components(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(5)
    base = [" ".join(rnd.choice("ab cd Ef gh IJ kl mn ö é".split()) for _ in range(rnd.choice([1, 3, 30, 300]))) for _ in range(25)]
    texts = [None, "", " \n ", "One", "one", "A b c\td"] + base
    for t in base:
        for _ in range(3):
            words = t.split()
            words[rnd.randrange(len(words))] = "zz"
            texts.append("  ".join(words))
    rows = [(t, i * 7 % 1009, "x", None) for i, t in enumerate(texts)]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {r[1]: _slow_fingerprint(r[0], 4) for r in rows}
    groups = _slow_components(prints, 4)
    assert got == {d: (f"{p:016x}", groups[d]) for d, p in prints.items()}


def test_links_within_keys_equal_a_comparison_of_all_pairs():
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 2**63, 12, dtype=np.uint64)
    codes = np.unique(np.concatenate([seeds[rng.integers(0, 12, 900)] ^ (np.uint64(1) << rng.integers(0, 64, 900, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 900, dtype=np.uint64)), seeds]))
    keys = rng.integers(0, 3, len(codes))
    a, b = link_within_keys(keys, codes.view(np.int64), 3)
    want = {}
    for k in range(3):
        want |= _slow_components({int(c): int(c) for c in codes[keys == k]}, 3)
    group = {int(c): int(c) for c in codes}
    for _ in range(20):
        for x, y in zip(a.view(np.uint64).tolist(), b.view(np.uint64).tolist(), strict=True):
            group[x] = group[y] = min(group[x], group[y])
    assert {c: want[c] for c in want} == group


def test_repeated_rows_and_empty_tables(spark):
    one = [("same text here", 3, None, None)] * 2 + [("same  TEXT here", 4, None, None), (None, 9, None, None)]
    docs = spark.createDataFrame(one, SCHEMA)
    assert sorted((r.doc_id, r.component_id) for r in simhash_groups(docs).collect()) == [(3, 3), (3, 3), (4, 3), (9, 9)]
    assert sorted(r.doc_id for r in first_of_each_group(docs).collect()) == [3, 9]
    assert simhash_groups(docs.limit(0)).collect() == []


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    alone, twice, other = "no other text is like this one", "two rows have this very text", "a third text with words of its own"
    rows = [(alone, None, "x", None), (twice, None, "x", None), (twice, 8, "x", None), (twice, 5, "x", None), (twice, 5, "x", None), (other, 5, "x", None)]
    got = first_of_each_group(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["text", "doc_id", "component_id", "bits"]
    assert sorted((r.text, r.doc_id) for r in got.collect()) == sorted([(alone, None), (twice, 5), (other, 5)])


def test_very_long_text():
    assert fingerprint(b"ab " * 100_000, 4) == _slow_fingerprint("ab ab ab ab", 4)
