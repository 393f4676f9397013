"""Fingerprint links, vector codes and the conversation trie against plain Python versions."""

import hashlib
import itertools
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from tidepool.llm import fingerprints, prefix_trie, vector_codes


def plain_fingerprint(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + k]) for i in range(max(len(words) - k + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(grams))


def smallest_reachable(names, linked):
    group = {n: n for n in names}

    def root(n):
        while group[n] != n:
            n = group[n]
        return n

    for a, b in itertools.combinations(sorted(group), 2):
        if linked(a, b):
            a, b = root(a), root(b)
            group[max(a, b)] = min(a, b)
    return {n: root(n) for n in names}


def test_fingerprint_groups(spark):
    draw = random.Random(4)
    long = [f"w{draw.randrange(50)}" for _ in range(400)]
    texts = [" ".join(long[:k] + ["Changed"] + long[k + 1:]) for k in range(0, 400, 40)]
    texts += [" ".join(f"x{draw.randrange(9)}" for _ in range(draw.randrange(1, 30))) for _ in range(60)]
    texts += [None, "", " \n", "one", "ONE", "a b", "É x\x0by\x85z É", texts[0]]
    rows = [(i, t, "en", 1.0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, code string, component double").repartition(3)
    found = {r.doc_id: r for r in fingerprints.link_fingerprints(docs, words=3, budget=2).collect()}
    prints = {i: plain_fingerprint(t, 3) for i, t, *_ in rows}
    expected = smallest_reachable(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert len(set(expected.values())) < len(set(prints.values()))


def test_fingerprints_of_odd_rows(spark):
    schema = "doc_id long, text string"
    assert fingerprints.link_fingerprints(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (5, "a b c"), (5, "something else"), (None, "alone here")]
    found = fingerprints.link_fingerprints(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 5), (5, 5), (5, 5)]


def test_large_subtries_are_opened(spark):
    """A crowd of codes around one centre, far too many for one task, among others."""
    draw = random.Random(8)
    centre = draw.getrandbits(64)
    flips = lambda n: sum(1 << b for b in draw.sample(range(64), n))
    codes = {centre ^ flips(draw.randrange(1, 7)) for _ in range(500)} | {draw.getrandbits(64) for _ in range(100)}
    codes |= {c ^ flips(2) for c in list(codes)[::9]}
    signed = [(c - (1 << 64) if c >> 63 else c,) for c in codes]
    links = fingerprints.close_codes(spark.createDataFrame(signed, "code long"), 2, most=20).collect()
    near = {c: c for c in codes}
    expected = smallest_reachable(codes, lambda a, b: (a ^ b).bit_count() <= 2)
    pairs = {(r.src % (1 << 64), r.dst % (1 << 64)) for r in links}
    assert smallest_reachable(near, lambda a, b: (a, b) in pairs or (b, a) in pairs) == expected


def plain_codes(vectors, parts, entries, rounds):
    """``vectors`` by id, as lists of whole numbers."""
    size = len(next(iter(vectors.values()))) // parts
    cut = {i: [v[p * size:(p + 1) * size] for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    far = lambda x, y: sum((a - b) ** 2 for a, b in zip(x, y, strict=True))
    assign = lambda: {i: [min(range(len(books[p])), key=lambda e: (far(v[p], books[p][e]), e)) for p in range(parts)] for i, v in cut.items()}
    for _ in range(rounds):
        near = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                own = [cut[i][p] for i in cut if near[i][p] == e]
                if own:
                    books[p][e] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    near = assign()
    return near, {i: sum(far(v[p], books[p][near[i][p]]) for p in range(parts)) for i, v in cut.items()}, books


@pytest.mark.parametrize("count", [3, 400])
def test_vector_codes(spark, count):
    draw = np.random.default_rng(5)
    values = (draw.normal(size=(count, 16)) * 0.3).astype(np.float32)
    values[1::7] = values[0]  # repeated vectors and so repeated first entries
    rows = [(i * 3, v.tolist(), i % 4 or None, 9) for i, v in enumerate(values)]
    odd = [(1, None, 1, 9), (2, [1.0] * 15 + [None], 1, 9), (4, [1.0] * 15 + [float("nan")], 1, 9), (5, [1.0] * 15 + [float("inf")], 1, 9)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, codes int").repartition(4)
    coded, books = vector_codes.compress(table)
    whole = {i * 3: [int(np.floor(float(x) * 4096)) for x in v] for i, v in enumerate(values)}
    near, error, expected = plain_codes(whole, 8, 16, 6)
    assert books.tolist() == expected
    assert {r.vec_id: (r.codes, r.error) for r in coded.collect()} == {i: (near[i], error[i]) for i in near}


def test_vector_codes_without_vectors(spark):
    coded, books = vector_codes.compress(spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int"))
    assert coded.count() == 0 and books.size == 0


def test_bounds_spare_most_scans():
    """Vectors in clear groups keep their entries, so later rounds scan few of them."""
    draw = np.random.default_rng(2)
    centres = draw.integers(-9000, 9000, (16, 1, 4))
    vectors = centres[draw.integers(0, 16, 5000)] + draw.integers(-300, 300, (5000, 1, 4))
    history = [centres.transpose(1, 0, 2) + 40]
    known = vector_codes.Nearest.unknown(5000, 1)
    assert known.update(vectors, history) == 5000
    history.append(centres.transpose(1, 0, 2))
    assert known.update(vectors, history) < 100
    assert (known.near[:, 0] == ((vectors - history[-1]) ** 2).sum(-1).argmin(1)).all()


def plain_trie(rows, block=100, most=6):
    """The trie node by node; ``rows`` are (conv_id, turn, role, text) without repeated turns."""
    own = defaultdict(list)
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own[conv].append((role or "", text or ""))
    paths = {}
    for c in own:
        h = zlib.crc32(str(c).encode()) % most
        paths[c] = own.get(c - c % block, [])[:h] + own[c][h:]
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        found = [below(n) for n in children[node]]
        saved = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        return sum(f[0] for f in found) or 1, saved + sum(f[1] for f in found)

    out = set()
    for node, convs in members.items():
        leaves, saved = below(node)
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), leaves, saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


@pytest.mark.parametrize("bits", [None, 4])
def test_trie_equals_plain_version(spark, monkeypatch, bits):
    """Also with a sketch that is far too small, and conversations read in several stretches."""
    monkeypatch.setattr(prefix_trie, "STRETCH", 4)
    draw = random.Random(6)
    rows = []
    for c in [*range(60), *range(100, 130), *range(205, 230), 5000, 9001]:  # block 200 lacks its first conversation
        for turn in range(draw.choice([1, 1, 2, 3, 5, 8, 14])):
            # made-up chat turns
            rows.append((c, turn or None, ("user", "assistant", None)[turn % 3], draw.choice(["hello", "héllo 😀", "", None, "yes"]) if draw.random() < 0.8 else f"text {draw.random()}"))
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, depth int").repartition(5)
    turns, convs = prefix_trie.share_openings(prefix_trie.number_turns(table))
    found = [tuple(r) for r in prefix_trie.prefix_trie(turns, convs, bits).select(*COLUMNS).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(rows)


def test_trie_of_few_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    trie = lambda rows: [tuple(r) for r in prefix_trie.prefix_trie(*prefix_trie.share_openings(prefix_trie.number_turns(spark.createDataFrame(rows, schema)))).collect()]
    assert trie([]) == []
    assert set(trie([(7, 1, "user", "hi"), (7, 2, "user", "ho"), (None, 1, "user", "lost")])) == plain_trie([(7, 1, "user", "hi"), (7, 2, "user", "ho")])
