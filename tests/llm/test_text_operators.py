"""Text, page and vector operators against brute force, round trips and held-out labels, odd rows included."""

import itertools
import os
import random
from fnmatch import fnmatchcase

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultcast.llm import (
    bit_fingerprints,
    jobs,
    line_quality,
    merkle,
    packed_tokens,
    packing,
    source_mix,
    subword_lattice,
    tokens,
    url_rules,
    vector_search,
    weak_toxicity,
)
from tests.conftest import data_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Made up for the tests: null, empty, blank, repeated and very long texts, a null id and sources that are null.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one two three four five"), (5, "one two three four five"), (5, "one two three four five"),
       (6, "word " * 30_000), (7, "é́ ß 'tis <|endoftext|> 汉字"), (None, "no id here"), (8, "ONE two THREE four five six. Seven!\nEight")]


def odd(spark):
    return spark.createDataFrame([(i, t, "en", None if n % 3 else "s", 0) for n, (i, t) in enumerate(ODD)], COLUMNS)


def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_rules_match_like_single_globs():
    rng = random.Random(1)
    rules = [url_rules.UrlRule("block", "".join(rng.choices("ab.*?", k=3)).replace("/", "") + "/" + "".join(rng.choices("ab*?", k=2))) for _ in range(40)]
    automaton = url_rules.GlobAutomaton(rules)
    urls = ["".join(rng.choices("ab.", k=rng.randint(0, 6))) + "/" + "".join(rng.choices("ab/", k=rng.randint(0, 5))) for _ in range(300)] + ["", "ab"]

    def fits(url, pattern):
        host, slash, path = url.partition("/")
        rule_host, _, rule_path = pattern.partition("/")
        return bool(slash) and (fnmatchcase(host, rule_host) or fnmatchcase(host, "*." + rule_host)) and fnmatchcase(path, rule_path + "*")

    want = [next((i for i, r in enumerate(automaton.rules) if fits(u, r.pattern)), -1) for u in urls]
    assert automaton.match(urls).tolist() == want and len(set(want)) > 5


def test_odd_urls(spark):
    urls = [None, "", "no scheme", "http://a.org", "http://A.Org/x?y", "http://b.com/de/#z", "ftp://x//y"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("host", F.lit("old"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, jobs.URL_RULES).collect()}
    assert got[0] == got[2] == ("", "", None, "allow") and got[3] == ("a.org", "", None, "allow")
    assert got[4] == ("a.org", "/x", "org/", "allow") and got[5] == ("b.com", "/de/", "com/de/", "block")


def test_mix_takes_its_targets(spark):
    rng = random.Random(2)
    docs = [(i, "w " * rng.randint(0, 900), "en", rng.choice(["a", "b", "c", None]), 0) for i in range(300)]
    docs = spark.createDataFrame(docs, COLUMNS)
    plays = source_mix.scheduled(source_mix.mixed(docs)).withColumn("taken", source_mix.words_taken())
    total = 0
    for r in plays.groupBy("source").agg(F.sum("size").alias("n"), F.max("target").alias("t"), F.sum("taken").alias("k"), F.max(F.col("taken") - 2 * F.col("size")).alias("over")).collect():
        assert abs(r.k - r.t) <= 1 and r.k <= 2 * r.n and r.over <= 0
        total += r.k
    words = docs.select(F.sum(source_mix.word_count("text"))).first()[0]
    assert abs(total - 1.5 * words) <= 4
    # whole documents: each source misses its target by half a document at most
    whole = {r.source: r.n for r in source_mix.mixed_documents(docs).groupBy("source").agg(F.sum(source_mix.word_count("text")).alias("n")).collect()}
    for r in plays.groupBy("source").agg(F.max("target").alias("t")).collect():
        assert abs(whole[r.source] - r.t) <= 451
    assert source_mix.mixed_documents(odd(spark)).columns == odd(spark).columns and source_mix.mixed_documents(nothing(spark)).count() == 0


def test_schedule_equals_drawing_slot_by_slot(spark):
    """Every slot's reversed bits pick a source by cumulative blocks; a source's slots play its words block by block."""
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, "w " * rng.randint(0, 90), "en", rng.choice("abbbc"), 0) for i in range(200)], COLUMNS)
    rows = source_mix.scheduled(source_mix.mixed(docs, block_words=16), block_words=16).select("row.doc_id", "*").collect()
    sources = {r.source: r for r in rows}
    bits = max(1, (rows[0].all_blocks - 1).bit_length())
    turns, heard = {s: 0 for s in sources}, []
    stream = {s: sorted((r.at_word, r.doc_id, r.size) for r in rows if r.source == s and r.size) for s in sources}
    words = {s: [d for _, d, n in own for _ in range(n)] for s, own in stream.items()}
    for slot in range(1 << bits):
        point = int(f"{slot:0{bits}b}"[::-1], 2)
        for s, r in sources.items():
            if r.from_block <= point < r.from_block + r.blocks:
                end = min(16 * (turns[s] + 1), r.target_words)
                heard += [(slot, words[s][w % r.source_size]) for w in range(16 * turns[s], end)]
                turns[s] += 1
        # every stretch of the schedule is near the targets
        assert all(abs(turns[s] - (slot + 1) * r.blocks / (1 << bits)) <= bits for s, r in sources.items())
    got = [(p["slot"], r.doc_id) for r in rows for p in r.plays for _ in range(p.n_words)]
    assert sorted(got) == sorted(heard) and len({slot for slot, _ in got}) == rows[0].all_blocks


def test_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer

    path = tokens.tokenizer_file()
    whole = Tokenizer.from_file(path)
    texts = [t for _, t in ODD if t] + ["a\x0bb\x0cc\x1cd", "ΣΑΣ it's  'S", "<|ENDOFTEXT|> x<|startoftext|>Y", "İi Éé ÿ×÷ a,b.c 12"]
    for text, ids in zip(texts, tokens.WordEncoder(path).encode([t.encode() for t in texts])):
        assert np.frombuffer(ids, tokens.ID).tolist() == whole.encode(text, add_special_tokens=False).ids, text[:50]


def test_packing_fills_sequences_without_gaps(spark):
    rows = packing.packed_documents(odd(spark), tokens.tokenizer_file()).toPandas()
    assert len(set(rows.doc_id.dropna())) == 8 and rows.length.max() <= 4096
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == np.cumsum([0, *own.length[:-1]]).tolist() and own.length.sum() <= 4096
    lengths = np.random.default_rng(3).integers(1, 3000, 4000)
    bins, _ = packing.sum_of_squares_bins(lengths, 4096)
    assert bins.max() + 1 <= 1.02 * lengths.sum() / 4096 + 1


@pytest.mark.parametrize("most, width", [(1 << 16, packed_tokens.ROW_IDS), (1_000, tokens.ID)])
def test_packed_rows_give_the_documents_back(spark, monkeypatch, most, width):
    monkeypatch.setattr(packed_tokens, "MOST_SHORT_IDS", most)
    path = tokens.tokenizer_file()
    rows = packed_tokens.packed_rows(odd(spark), path)
    parts = packed_tokens.unpacked(rows).where("doc_id NOT IN (5)").orderBy("doc_id", "start").collect()
    got = {i: b"".join(bytes(p.ids) for p in own) for i, own in itertools.groupby(parts, lambda p: p.doc_id)}
    for i, text in ODD:
        if i not in (5, None):
            want = np.frombuffer(next(tokens.WordEncoder(path).encode([text and text.encode()])), tokens.ID).tolist() + [1]
            assert np.frombuffer(got[i], width).tolist() == want
    first = rows.orderBy("sequence_id").first()
    assert len(first.input_ids) == 4096 * width.itemsize and np.frombuffer(bytes(first.position_ids), "<u2")[0] == 0
    assert packed_tokens.packed_rows(nothing(spark), path).count() == 0


def test_near_copies_link_like_all_pairs(spark):
    rng = random.Random(4)
    seeds = [rng.getrandbits(64) for _ in range(60)]
    bits = sorted({0, *seeds, *(s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for s in seeds for _ in range(6))})
    signed = [(i, b - (1 << 64) if b >> 63 else b) for i, b in enumerate(bits)]
    groups = bit_fingerprints.near_groups(spark.createDataFrame(signed, "doc_id long, _bits long"), bit_fingerprints.run_folder(spark, "test"))
    got = {r["first_id"]: r["group_id"] for r in groups.collect()}
    group = list(range(len(bits)))
    for _ in range(len(bits)):
        before = list(group)
        for i, j in itertools.combinations(range(len(bits)), 2):
            if (bits[i] ^ bits[j]).bit_count() <= 4:
                group[i] = group[j] = min(group[i], group[j])
        if group == before:
            break
    assert got == dict(enumerate(group)) and len(set(group)) < len(bits) / 2


def test_one_document_of_each_group_stays(spark):
    kept = [r.doc_id for r in bit_fingerprints.one_of_each_group(odd(spark)).collect()]
    assert sorted(kept, key=repr) == sorted([1, 4, 6, 7, None, 8], key=repr)
    assert bit_fingerprints.one_of_each_group(nothing(spark)).count() == 0


def test_fingerprints_locate_edits(spark):
    text = "\n".join(f"Line {i} says something about {i * i}." for i in range(80))
    edited = text.replace("Line 40 says", "Line 40 denies")
    one, other = merkle.tree(text.encode()), merkle.tree(edited.encode())
    gone, new = merkle.differing_passages(one, other)
    assert one == merkle.tree(text.encode()) != other and gone.total() == new.total() == 1
    assert 0.95 < merkle.likeness(one, other) < 1 == merkle.likeness(one, one) and merkle.likeness(one, merkle.tree(b"")) == 0
    rows = merkle.edit_report(odd(spark)).collect()
    assert len(rows) == len(ODD) and all(0 <= r.near_edited <= 1 for r in rows) and merkle.edit_report(nothing(spark)).count() == 0


def test_spellings_are_summed():
    pieces = [b" ", b" a", b" ab", b"a", b"b", b"c", b"bc"]
    lattice = subword_lattice.Lattice(pieces, np.log([0.1, 0.3, 0.2, 0.1, 0.2, 0.05, 0.05]), 0.0)
    p = dict(zip(pieces, np.exp(lattice.log_p)))

    def brute(word):
        return 1.0 if not word else sum(p[word[:n]] * brute(word[n:]) for n in range(1, len(word) + 1) if word[:n] in p)

    words = [b"abc", b"a", b"bca", b"cab"]
    assert np.allclose(np.exp(lattice.spell(words)[0]), [brute(b" " + w) for w in words])


def test_long_words_are_spelled_like_short_ones(monkeypatch):
    lattice = subword_lattice.Lattice(subword_lattice.vocabulary(tokens.tokenizer_file("piece_bpe_32k.model")))
    rng = random.Random(10)
    # made up: real words, runs of letters and of bytes that no piece joins
    batch = [b"internationalization", b"a", "日本語".encode() * 40, *("".join(rng.choices("etaoin", k=n)).encode() for n in (3, 90, 400))]
    want, counts = lattice.spell(batch, expected=True)
    monkeypatch.setattr(subword_lattice, "LONG_WORD", 2)
    monkeypatch.setattr(subword_lattice, "STRETCH", 37)
    got, own = lattice.spell(batch, expected=True)
    assert np.allclose(got, want) and np.allclose(own, counts) and np.allclose(lattice.spell(batch)[0], want)
    assert lattice.longest == max(map(len, lattice.pieces)) > 12


def test_text_probabilities_of_odd_rows(spark):
    path = tokens.tokenizer_file("piece_bpe_32k.model")
    rows = subword_lattice.text_probabilities(odd(spark), F.col("doc_id") != 8, path).collect()
    assert len(rows) == len(ODD) and all(np.isfinite(r.score) and r.score < 0 for r in rows)
    assert subword_lattice.text_probabilities(nothing(spark), F.lit(True), path).count() == 0


def test_vector_search_recall(spark):
    rng = np.random.default_rng(5)
    v = rng.normal(size=(3000, 16))
    v[2000:] = v[7]  # made up: a third of all rows are copies
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(3000, None), (3050, [0.0] * 16), (3100, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.nearest(vectors.where("vec_id % 50 = 0"), vectors).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    want = {}
    for q in range(0, 3000, 50):
        like = (unit @ unit[q]).round(12)
        like[q] = -9
        want[q] = np.lexsort((np.arange(3000), -like))[:5].tolist()
    assert set(got) == set(want) and got[2500] == want[2500]
    assert np.mean([len(set(got[q]) & set(want[q])) / 5 for q in want]) >= 0.9


def test_vector_search_recall_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_VECTORS", 20)  # 600 lists, as many as 120,000 vectors have
    v = np.random.default_rng(6).normal(size=(12_000, 64))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    found = vector_search.nearest(vectors.where("vec_id % 50 = 0"), vectors).collect()
    like = v[::50] @ v.T
    like[np.arange(240), np.arange(0, 12_000, 50)] = -9
    want = {(50 * q, int(i)) for q, row in enumerate(like) for i in np.argsort(-row)[:5]}
    recall = len(want & {(r.query_id, r.vec_id) for r in found}) / len(want)
    assert recall >= 0.9, recall


def test_vector_search_fills_short_answers(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_VECTORS", 30)
    for name, least in (("LEAST_SEARCHED", 1), ("RECALL", 0.1)):  # so few lists are read that some answers come out short
        monkeypatch.setattr(vector_search, name, least, raising=False)
    rng = np.random.default_rng(7)
    # made up: ten large groups and, apart from them, forty groups of three
    groups = np.repeat(rng.normal(size=(50, 32)), [288] * 10 + [3] * 40, axis=0)
    rows = [(i, x.tolist()) for i, x in enumerate(groups + 0.02 * rng.normal(size=groups.shape))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(vectors.where("vec_id >= 2880 OR vec_id % 50 = 0"), vectors)
    counts = {r.query_id: r["count"] for r in found.groupBy("query_id").count().collect()}
    assert counts == {q: 5 for q in [*range(0, 2880, 50), *range(2880, 3000)]}


@pytest.mark.parametrize("job, label, least", [(jobs.score_quality, "quality", 0.95), (jobs.score_toxicity, "toxic", 0.93)])
def test_held_out_accuracy(spark, job, label, least):
    folder = data_dir("sf0.1")
    scores = job(spark, folder).join(spark.read.parquet(os.path.join(folder, "labels.parquet")), "doc_id").where("held_out")
    assert scores.select(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_marginals_equal_enumeration():
    """Every labelling of short made-up chains, weighed and summed."""
    rng = np.random.default_rng(8)
    for counts in ([1, 4, 7, 2], [3] * 20 + [9]):
        starts, change = np.cumsum([0, *counts]), rng.normal(size=(2, 2))
        score = 2 * rng.normal(size=starts[-1])
        want = []
        for i, j in itertools.pairwise(starts):
            paths = np.array(list(itertools.product((0, 1), repeat=int(j - i))))
            weight = np.exp(paths @ score[i:j] + change[paths[:, :-1], paths[:, 1:]].sum(axis=1))
            want += (weight @ paths / weight.sum()).tolist()
        assert np.allclose(line_quality.chance_of_good(score, change, starts), want)
        assert np.allclose(line_quality.chain_marginals(score, change, starts)[0], want)


def test_long_texts_score_like_their_features(monkeypatch):
    """A text scored piece by piece equals the plain product of expanded features and weights."""
    rng, line = random.Random(9), lambda: " ".join(rng.choices(["alpha", "B2", "..", "ccc", "é"], k=rng.randint(0, 6)))
    texts = ["\n".join(line() for _ in range(n)).encode() for n in (1, 2, 400, 30)]
    lines = line_quality.line_features(texts)
    features = line_quality.with_neighbours(lines)
    knots = np.quantile(features, np.linspace(0.02, 0.98, line_quality.KNOTS), axis=0).T.astype(np.float32)
    model = line_quality.QualityModel(knots, np.random.default_rng(9).normal(size=1 + knots.size) / 9, np.array([[0.5, -0.5], [-0.2, 0.4]]))
    good = line_quality.chain_marginals(model.expand(features) @ model.weights, model.change, lines.starts)[0]
    weight = lines.length + 1.0
    want = [(good[i:j] @ weight[i:j]) / weight[i:j].sum() for i, j in itertools.pairwise(lines.starts)]
    assert np.allclose(model.score(texts), want)
    monkeypatch.setattr(line_quality, "PIECE_BYTES", 50)
    assert np.allclose([model.score([t])[0] for t in texts], want)


def test_classifiers_take_odd_rows(spark):
    labels = spark.createDataFrame([(4, 1, 0), (8, 0, 1), (2, None, None)], "doc_id long, quality int, toxic int")
    for fit in (line_quality.quality_model, weak_toxicity.toxicity_model):
        for some in (labels, labels.limit(0)):
            scores = [r.score for r in line_quality.scored_texts(odd(spark), fit(odd(spark), some)).collect()]
            assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
