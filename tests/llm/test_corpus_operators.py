"""The corpus operators against brute-force versions, on small made-up documents with odd rows."""

import itertools
import json
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidepool.llm import language_model, mixing, near_copies, neighbours, packing, quality, quality_rules, sharding, tool_chats, toxicity
from tidepool.llm.words import find_words

DOCS = "doc_id long, text string, lang string, source string, n_chars int, shard int, copy int, score double"


def make_text(draw, n, words=400):
    return " ".join(f"w{int(draw.random() ** 2 * words)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: near and exact copies, a hot source, null, empty and blank texts, a long text, repeated and null ids."""
    draw = random.Random(1)
    texts = [make_text(draw, draw.randint(3, 120)) for _ in range(60)]
    near = texts[0].split() + make_text(draw, 100).split()
    texts += [" ".join(near)] + [" ".join(near[:k] + ["new"] + near[k + 1:]) for k in (5, 60, 90)]
    texts += [texts[3], texts[3].upper(), None, "", " \n\t", "a", "A b", make_text(draw, 9000), "x\x0by\x85z q É. Ünï"]
    rows = [(k, t, "en", "s0" if k % 3 else f"s{k % 7}", 0, 9, 9, 9.0) for k, t in enumerate(texts)]
    rows += [(2, texts[2], None, None, None, None, None, None), (None, "no id here", "en", "s1", 1, 1, 1, 1.0)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_words(docs):
    texts = [r.text for r in docs.collect()]
    found = find_words(pa.array(texts))
    expected = [words_of(t) for t in texts]
    assert found.counts.tolist() == [len(w) for w in expected]
    flat = list(itertools.chain(*expected))
    assert len(set(zip(flat, found.hashes.tolist(), strict=True))) == len(set(flat)) == len(set(found.hashes.tolist()))


@pytest.mark.parametrize("k, percent", [(4, 85), (2, 60)])
def test_links_equal_all_pairs(docs, k, percent):
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text").cache()
    sets = {}
    for r in rows.collect():
        w = words_of(r.text)
        sets[r.doc_id] = {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    links = Counter()
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert max(links.values()) > 2
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in near_copies.link_documents(rows, k, percent).collect()}
    assert found == {i: (len(s), group[i], links[i]) for i, s in sets.items()}


def test_blocks_of_large_clusters_meet(docs, monkeypatch):
    whole = sorted(map(tuple, near_copies.link_documents(docs).collect()), key=str)
    monkeypatch.setattr(near_copies, "BLOCK", 150)
    assert sorted(map(tuple, near_copies.link_documents(docs).collect()), key=str) == whole
    assert len(whole) == docs.count()


def test_rows_with_null_or_repeated_ids_are_kept_by_text(spark):
    """Made-up rows: only copies go, whatever their ids; of these the smallest id stays."""
    text = lambda k: " ".join(f"t{k}w{i}" for i in range(30))
    rows = [(5, text(0)), (None, text(0)), (None, text(1)), (None, text(2)), (None, text(2).upper()), (7, text(3)), (7, text(4)),
            (3, text(4)), (8, text(5)), (8, text(5)), (9, text(6)), (9, text(7)), (None, None), (None, None), (None, " "), (4, ""), (4, "")]
    kept = near_copies.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    found = Counter((r.doc_id, (r.text or "").lower()) for r in kept)
    assert found == Counter({
        (5, text(0)): 1, (None, text(1)): 1, (None, text(2)): 1, (7, text(3)): 1, (3, text(4)): 1, (8, text(5)): 1,
        (9, text(6)): 1, (9, text(7)): 1, (None, ""): 2, (None, " "): 1, (4, ""): 2,
    })


def test_shards_match_the_mixture(docs):
    rows = sharding.interleave_shards(docs, 5).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == docs.count() and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in sizes:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sizes[shard]))
    for source, n in Counter(r.source for r in rows).items():
        assert all(abs(sum(r.source == source for r in rows if r.shard == s) - n / 5) <= 2 for s in sizes)
    assert sharding.interleave_shards(docs.limit(0), 5).count() == 0


def test_poisson_steps_and_mixture(spark):
    steps = spark.range(1).select(mixing.poisson_steps(F.lit(2.5)).alias("s")).first().s
    assert steps[:6] == pytest.approx(np.cumsum([math.exp(-2.5) * 2.5 ** k / math.factorial(k) for k in range(6)]))
    rows = spark.range(20_000).selectExpr("id as doc_id", "'text' as text", "if(id % 10 = 0, 'a', null) as source")
    weights = spark.createDataFrame([("a", 1.0), (None, 1.0)], "source string, weight double")
    counts = {r.source: r["count"] for r in mixing.mix_sources(rows, weights).groupBy("source").count().collect()}
    assert counts["a"] == pytest.approx(10_000, rel=0.06) and counts[None] == pytest.approx(10_000, rel=0.06)
    assert mixing.mix_sources(rows.limit(0)).count() == 0


def test_cuts_are_the_best_ones():
    draw = random.Random(3)
    for _ in range(30):
        at = np.cumsum([0] + [draw.randint(1, 6) for _ in range(9)])
        penalty = np.array([draw.choice([0, 2, 5]) for _ in at])
        cost = lambda cuts: sum(10 - (at[b] - at[a]) + penalty[b] for a, b in itertools.pairwise([0, *cuts]))
        options = [[*c, 9] for n in range(9) for c in itertools.combinations(range(1, 9), n)]
        best = min(cost(c) for c in options if all(at[b] - at[a] <= 10 for a, b in itertools.pairwise([0, *c])))
        assert cost(packing.best_cuts(at, penalty, 10)) == best


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = packing.pack_documents(rows, limit=64).collect()
    for r in rows.collect():
        own = sorted((p for p in pieces if p.doc_id == r.doc_id), key=lambda p: p.start)
        assert sum((p.ids for p in own), []) == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
    for _, sequence in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), key=lambda p: p.sequence_id):
        end = 0
        for p in sequence:
            assert p.offset == end
            end += p.length
        assert end <= 64
    assert packing.pack_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [2_000, language_model.BLOCK])
def test_language_model(docs, monkeypatch, block):
    """Every n-gram counts, whichever block its texts are in, and equal texts get equal scores."""
    monkeypatch.setattr(language_model, "BLOCK", block)
    monkeypatch.setattr(language_model, "SHARE", 5_000)
    rows = docs.select("doc_id", F.col("text").alias("own"), "text")
    grams_of = lambda tokens: Counter(tuple(tokens[i:i + k]) for k in (1, 2, 3) for i in range(len(tokens) - k + 1))
    learnt = lambda r: r.doc_id is not None and r.doc_id % 4 > 0
    texts = [[*words_of(r.text), None] for r in docs.collect() if learnt(r)]
    counts = sum(map(grams_of, texts), Counter())
    n, v = sum(map(len, texts)), sum(len(g) == 1 for g in counts)

    def chance(history, word):
        if not history:
            return (counts[word,] + 1) / (n + v + 1)
        prior = language_model.PRIOR
        return (counts[*history, word] + prior * chance(history[1:], word)) / (counts[history] + prior)

    found = language_model.score(rows, F.col("doc_id") % 4 > 0).collect()
    assert len(found) == docs.count()
    for r in found:
        tokens = [*words_of(r.own), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t,] > 0 for t in tokens), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t,] + 1) / (n + v + 1)) for t in tokens))
        assert r.score == pytest.approx(sum(math.log10(chance(tuple(tokens[max(0, i - 2):i]), t)) for i, t in enumerate(tokens)))
    scores = {}
    assert all(scores.setdefault(r.own or "", r.score) == pytest.approx(r.score) for r in found)
    words = [g[0] for g in counts if len(g) == 1]
    for history in [(), *(g for g in counts if len(g) < 3 and g[-1] is not None)][:40]:  # with one unseen word, chances add up to one
        assert sum(chance(history, w) for w in [*words, "never seen"]) == pytest.approx(1)
    assert language_model.score(rows, F.lit(False)).where("score is null or isnan(score)").count() == 0
    assert language_model.score(rows.limit(0), F.lit(True)).count() == 0


def test_rare_word_pairs_count_in_a_large_corpus(spark):
    """A pair of words seen three times among two million others still makes its texts likelier."""
    filler = spark.range(2000).selectExpr("id", "concat_ws(' ', transform(sequence(1, 1000), i -> concat('w', pmod(hash(id, i), 50)))) as text")
    pairs = spark.createDataFrame([(-1, "blue heron"), (-2, "blue heron"), (-3, "blue heron"), (-4, "blue heron"), (-5, "heron blue")], "id long, text string")
    scores = {r.id: r.score for r in language_model.score(filler.union(pairs), F.col("id") > -4).where("id < 0").collect()}
    assert scores[-4] > scores[-5] + 2


def test_levenshtein_automaton_equals_edit_distance():
    def near(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = list(itertools.accumulate(range(1, len(b) + 1), lambda left, j: min(left + 1, row[j] + 1, row[j - 1] + (x != b[j - 1])), initial=i))
        return row[-1] <= 1

    terms = ["abcab", "bbacca", "cab"]
    matcher = toxicity.Matcher([toxicity.Term(t, False) for t in terms] + [toxicity.Term("ccc", True)], frozenset({"abcaa"}))
    for n in range(8):
        for word in map("".join, itertools.product("abc", repeat=n)) if n < 7 else ["bbaccab", "cccabca"]:
            exact = word in terms or word.startswith("ccc")
            fuzzy = word != "abcaa" and any(near(word, t) for t in terms if len(t) >= toxicity.FUZZY_LENGTH)
            assert matcher.match(word) == (1.0 if exact else toxicity.MISSPELLED if fuzzy else 0.0), word


def test_misspelled_forms_of_a_stem_are_found(spark):
    """An invented insult in several forms, one of them too rare to prove anything by itself."""
    rows = [("blork", True, 64, 0), ("blorken", False, 30, 0), ("blorkest", False, 30, 0), ("blorkung", False, 4, 0)]
    rows += [(f"plain{k}", False, 10, 10) for k in range(40)]
    terms = toxicity.learn_terms(spark.createDataFrame(rows, "key string, stem boolean, toxic long, clean long"), 100, 100)
    matcher = toxicity.Matcher(terms)
    assert toxicity.Term("blork", True) in terms and matcher.match("blorkish") == 1.0
    assert [matcher.match(w) for w in ("bxorken", "lborkest", "bxorkest", "borkung", "plain1")] == [0.5, 0.0, 0.5, 0.5, 0.0]


def test_quotations_count_less_than_abuse():
    assert toxicity.context(["you", "blork"], 1) > toxicity.context(["the", "blork"], 1) > toxicity.context(["word", '"blork"'], 1)


def test_classifiers_on_held_out_rows(spark):
    """Made-up texts: toxic ones hold an invented insult, poor ones are full of marks."""
    draw = random.Random(5)
    rows = []
    for k in range(600):
        words = make_text(draw, 60, 5000).split()
        if k % 4 == 0:
            words[draw.randint(0, 59)] = words[draw.randint(0, 59)] = "blorkhead"
        rows.append((k, " ".join(w + "$%" if k % 3 == 0 else w for w in words), int(k % 4 == 0), int(k % 3 != 0)))
    rows += [(600, None, None, None), (601, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, good int").repartition(4).cache()
    seen = docs.where("doc_id % 5 <> 0")
    toxic = toxicity.score(docs, toxicity.fit(docs, seen.selectExpr("doc_id", "toxic as label")), docs.columns)
    assert toxic.where("doc_id % 5 = 0 and doc_id < 600 and (toxicity >= 0.3) <> (toxic = 1)").count() == 0
    measured = quality.measure(docs, ["doc_id", "good"])
    scored = quality.score(measured, quality.fit(measured, seen.selectExpr("doc_id", "good as label")))
    assert scored.where("doc_id % 5 = 0 and doc_id < 600 and (score >= 0.3) <> (good = 1)").count() == 0
    none = docs.limit(0).selectExpr("doc_id", "good as label")
    assert {r.score for r in quality.score(measured, quality.fit(measured, none)).collect()} == {0.5}
    assert toxicity.keep_civil(docs.limit(0), none).count() == 0


@pytest.mark.parametrize("block", [8192, 90])
def test_neighbours_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "INDEX_BLOCK", block)
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(400, 16))
    vectors[7] = vectors[40]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (920, [0.0] * 16), (940, [math.nan] * 16), (960, [None] * 16), (980, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, 10).collect()
    hits = 0
    for q in range(0, 400, 20):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        scores = vectors @ vectors[q]
        best = [k for k in np.lexsort((np.arange(400), -scores)) if k != q][:10]
        assert len(own) == 10 and all(r.score == pytest.approx(scores[r.vec_id]) for r in own)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 200 and {r.query_id for r in found} == set(range(0, 400, 20))


def test_measures_and_binomial_tail(spark, docs):
    for r in quality_rules.text_measures(docs).collect():
        text = r.document.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        assert r.n_words == len(words) and r.word_chars == sum(map(len, words))
        assert r.n_repeat_words == len({i + j for i, x in enumerate(windows) if often[x] > 1 for j in range(3)})
    tail = spark.range(1).select(quality_rules.binomial_tail(F.lit(3).cast("long"), F.lit(50).cast("long"), 0.1)).first()[0]
    assert tail == pytest.approx(sum(math.comb(50, i) * 0.1 ** i * 0.9 ** (50 - i) for i in range(4)))


def test_tool_chats(spark):
    """A made-up chat whose second call feeds the first, with a late result, a bad argument and an unknown id."""
    call = lambda i, name, args: (i, name, args)
    rows = [
        ("c", 0, "user", "hi", [], None), ("c", 1, "assistant", None, [
            call("x", "sum", '{"b": {"$result": "y"}, "a": 1}'), call("y", "sum", '{"b": 2, "a": "1"}'), call("y", "none", "{")], None),
        ("c", 2, "tool", "3", [], "y"), ("c", 3, "user", "and?", [], None), ("c", 4, "tool", "4", [], "x"), ("c", 5, "tool", "?", [], "z"),
        (None, None, None, None, None, None),
    ]
    messages = spark.createDataFrame(
        rows, "conv_id string, turn int, role string, text string, tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
    )
    tools = spark.createDataFrame(
        [("sum", [("a", "integer", True), ("b", "integer", True)])], "name string, parameters array<struct<name: string, type: string, required: boolean>>"
    )
    found = tool_chats.format_chats(messages, tools).where("conv_id = 'c'").orderBy("position").collect()
    assert [(r.kind, r.call_id) for r in found] == [
        ("message", None), ("message", None), ("call", "y"), ("result", "y"), ("call", "y"), ("call", "x"), ("result", "x"), ("message", None), ("result", "z"),
    ]
    problems = {(r.kind, r.call_id): r.problems for r in found if "unknown tool" not in r.problems}
    assert problems["call", "y"] == ["wrong type of a"] and problems["call", "x"] == [] and problems["result", "z"] == ["no call"]
    line = next(r.line for r in found if r.kind == "call" and r.call_id == "x")
    assert line == json.dumps(json.loads(line), sort_keys=True, separators=(",", ":"))
    assert tool_chats.format_chats(messages.limit(0), tools).count() == 0


def tail(k, n, p):
    ways = lambda i: math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
    return sum(math.exp(ways(i) + i * math.log(p) + (n - i) * math.log(1 - p)) for i in range(k + 1))


def test_cutoffs_equal_plain_version(spark):
    """Over strata of several sizes, one too small to prove anything."""
    draw = random.Random(3)
    rows = [(s, draw.random() ** 3, draw.random() ** 9) for s, n in (("a", 900), ("b", 2500), ("c", 20)) for _ in range(n)]
    found = quality_rules.safe_cutoffs(spark.createDataFrame(rows, "lang string, x double, y double"), "lang", ["x", "y"], 0.1, 0.05)
    expected = {}
    for s in "abc":
        for at, rule in ((1, "x"), (2, "y")):
            values = [math.ceil(r[at] * quality_rules.GRID) for r in rows if r[0] == s]
            proven = [c for c in range(quality_rules.GRID + 1) if tail(sum(v > c for v in values), len(values), 0.05) <= 0.05 / 6]
            if proven:
                expected[s, rule] = min(proven) / quality_rules.GRID
    assert {(r.stratum, r.rule): r.cutoff for r in found.collect()} == expected
    assert {s for s, _ in expected} == {"a", "b"}


def test_cutoffs_keep_their_promise(spark):
    """Of 60 simulated samples with two strata each, few have one that loses more than allowed."""
    draw = random.Random(9)
    rows = [(f"{sample}-{s}", draw.random()) for sample in range(60) for s in range(2) for _ in range(600)]
    cells = spark.createDataFrame(rows, "lang string, x double")
    # One call judges all samples; its error is shared out over 120 tests, so two tests of a sample have a sixtieth of it.
    found = quality_rules.safe_cutoffs(cells, "lang", ["x"], 0.05, 60 * 0.2).collect()
    broken = {r.stratum.split("-")[0] for r in found if 1 - r.cutoff > 0.05}  # a uniform value lies above c with chance 1 - c
    assert len(found) == 120 and len(broken) <= 60 * 0.2 + 8


def test_verdicts_of_odd_rows(spark):
    """Repeated lines, few words and much repetition; columns with the names of measures stay apart."""
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join(words), "too few words", " ".join(words[:3] * 30), None, "\n".join([" ".join(words)] * 2), " ".join(words) + " ###"]
    docs = spark.createDataFrame([(k, t, None, -1, "own") for k, t in enumerate(texts)], "doc_id long, text string, lang string, n_words int, stratum string")
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    judged = {r.document.doc_id: r for r in quality_rules.judge_documents(quality_rules.text_measures(docs), labels).collect()}
    assert [judged[k].base_failed for k in range(6)] == [False, True, True, True, True, False]
    assert all(r.kept != r.base_failed and (r.document.n_words, r.document.stratum) == (-1, "own") for r in judged.values())
    assert quality_rules.judge_documents(quality_rules.text_measures(docs.limit(0)), labels.limit(0)).count() == 0


def test_stages_keep_columns_of_any_name(spark, docs):
    """Columns called like those that the operators use come back unchanged."""
    names = {"toxicity": 0.5, "score": 7.0, "statistics": "s", "key": 1, "blank": 2, "gone": 3, "own": 4, "copy": 5, "row": 6, "number": 7, "component": 8}
    wide = docs.select("doc_id", "text", "source", *(F.lit(v).alias(k) for k, v in names.items())).where("doc_id < 30 and source is not null")
    labels = wide.selectExpr("doc_id", "doc_id % 2 as label")
    for stage in (
        lambda d: toxicity.keep_civil(d, labels.selectExpr("doc_id", "0 as label")), lambda d: quality.keep_good(d, labels.selectExpr("doc_id", "1 as label")),
        near_copies.keep_one_of_each, lambda d: mixing.mix_sources(d, number=None),
    ):
        out = stage(wide)
        assert out.columns == wide.columns
        rows = out.collect()
        assert rows and all(r[k] == v for r in rows for k, v in names.items())


def test_texts_that_share_one_word_are_no_copies():
    """Two unrelated texts with one long word in common, a near copy of the first, and texts of short words only."""
    draw = random.Random(2)
    first = [f"word{draw.random()}" for _ in range(40)]
    texts = [" ".join(first), " ".join(["common"] + [f"other{draw.random()}" for _ in range(40)]), " ".join(first[:38] + ["common"]), "a bc d", "x yz w", None, ""]
    minima = toxicity.vocabulary(pa.RecordBatch.from_pydict({"text": pa.array(texts)}))[1]
    assert toxicity.first_of_copies(np.array(minima.to_pylist())).tolist() == [0, 1, 0, 3, 4, 5, 5]
