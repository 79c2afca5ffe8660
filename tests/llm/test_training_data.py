"""Every training-data operator against plain Python on small, odd rows. All texts are made up."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tieout.llm import (benchmark_windows, boosted_rules, coded_tokens, factor_machine, jaccard_regions,
                        license_diagonals, listed_keys, preference_format, source_mixture, toxic_windows, warc_captures)
from tieout.llm import wordbytes
from tieout.llm.document_stats import features, statistics

SPACED, LETTERS = "[^\x20\x09-\x0D]+", "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Near and exact copies, repeated lines, odd white space, long words, empty and null texts."""
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("ka", "Lo", "mé", "ŠU", "ß", "x1") for b in ("ri", "no", "t.", "-z", "Ée", "日本")]
    out = [None, "", "   \n\t ", "one", "Two words", "a b c", "a b c", "\x0b\x0c", "y" * 70_000, "é ü 　 x  z  w"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([12, 60, 200]))]
        out.append(" ".join(base))
        for edits in (0, 1, 3, 15):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append("\n".join([" ".join(copy[:9]), " ".join(copy[9:])]))
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with null and repeated ids and a column whose name an operator also uses."""
    rows = [(i if i % 17 else None, t, "xx", ["a", "b", None, "c", "a", "a"][i % 6], len(t or ""), "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[20], rows[20]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_statistics_match_plain_counts(texts):
    got = statistics(pa.array(texts))
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(SPACED, text)
        runs = list(zip(words, words[1:], words[2:]))
        again = {j + k for j, g in enumerate(runs) if Counter(runs)[g] > 1 for k in range(3)} if len(runs) < 300 else None
        lines = [x for x in text.split("\n") if re.search(SPACED, x)]
        assert got["n_words"][i] == len(words) and got["word_chars"][i] == sum(map(len, words))
        assert got["n_dup_lines"][i] == len(lines) - len(set(lines))
        assert again is None or got["n_repeat_words"][i] == len(again)


def test_trees_keep_their_monotone_direction():
    rng = np.random.default_rng(0)
    x = rng.random((800, 2))
    y = ((x[:, 0] + 0.3 * np.sin(9 * x[:, 0]) < 0.6) & (x[:, 1] > 0.2)).astype(float)
    trees = boosted_rules.fit_trees(x, y, np.array([-1, 0]))
    assert ((trees.score(x) > 0.5) == (y > 0.5)).mean() > 0.9
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.7)], axis=1)
    assert (np.diff(trees.score(line)) <= 1e-12).all()


def test_rules_give_a_row_for_every_row(documents, empty):
    trees = boosted_rules.fit_trees(np.zeros((0, 10)), np.zeros(0), np.zeros(10))
    rows = boosted_rules.apply_rules(documents, trees).collect()
    assert len(rows) == documents.count() and all(r.base_failed for r in rows if r.n_words < 50)
    assert boosted_rules.apply_rules(empty, trees).count() == 0


def test_rules_match_plain_python(documents):
    """Limits from plain counts, and each tree walked node by node."""
    rng = np.random.default_rng(2)
    rows = documents.collect()
    x = features(statistics(pa.array([r.text for r in rows])))
    trees = boosted_rules.fit_trees(x, (x[:, 8] + rng.normal(0, 0.1, len(x)) > np.median(x[:, 8])).astype(float), np.zeros(x.shape[1]))
    want = Counter()
    for r, f in zip(rows, x, strict=True):
        words = re.findall(SPACED, r.text or "")
        runs = list(zip(words, words[1:], words[2:]))
        counts = Counter(runs)
        again = {j + k for j, g in enumerate(runs) if counts[g] > 1 for k in range(3)}
        total = trees.start
        for feature, threshold, value in zip(trees.feature, trees.threshold, trees.value, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if f[feature[node]] > threshold[node] else 1)
            total += value[node - len(feature)]
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        want[r.doc_id, len(re.findall(r"[#*$%&|<>]", r.text or "")), failed, not failed and total >= 0] += 1
    got = boosted_rules.apply_rules(documents, trees, ("doc_id", "score"))
    assert got.columns.count("score") == 1 and len({k[3] for k in want}) == 2
    assert Counter(map(tuple, got.select("doc_id", "n_symbols", "base_failed", "kept").collect())) == want


def test_factor_machine_scores_all_pairs_in_linear_time():
    texts = pa.array(["good plain words here"] * 30 + ["BAD ## $$ words"] * 30)
    y = np.repeat([1.0, 0.0], 30)
    model = factor_machine.fit_factor_machine(texts, pa.array([20] * 60), y, least_steps=50)
    assert ((model.score(texts, pa.array([20] * 60)) > 0.5) == (y > 0.5)).all()
    rows = model.rows(texts[:1], pa.array([None], pa.int64()))
    v = model.factor[rows.index] * rows.value[:, None]
    pairs = sum(v[i] @ v[j] for i in range(len(v)) for j in range(i))
    assert np.isclose(model.raw(rows)[0][0], model.bias + model.weight[rows.index] @ rows.value + pairs)


def test_toxicity_learns_planted_words_and_finds_them_late_in_a_text(documents, empty):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    clean = [" ".join(word() for _ in range(80)) for _ in range(80)]
    toxic = [t.replace(" ", " zzrude ", 2) for t in clean[:40]]
    y = np.array([0.0] * 40 + [1.0] * 40)
    model = toxic_windows.fit_toxicity(pa.array(clean[40:] + toxic), y, 0.5, least_steps=60)
    long = " ".join(clean) + " zzrude " + word()
    scores = model.score(pa.array([clean[60], long, None, ""]))
    assert scores[0] < 0.3 < scores[1] and (scores[2:] < 0.3).all()
    kept = toxic_windows.drop_toxic(documents, model)
    assert kept.columns == documents.columns and toxic_windows.drop_toxic(empty, model).count() == 0


def test_quality_is_learnt_from_word_pairs_of_other_texts():
    """Neither word tells alone; only the two together mark a good text."""
    rng = random.Random(4)
    draw = lambda: (rng.random() < 0.5, rng.random() < 0.5)
    marks = [draw() for _ in range(1200)]
    texts = pa.array([f"{'red' if a else 'blue'} {'square' if b else 'circle'}" for a, b in marks])
    y, length = np.array([float(a == b) for a, b in marks]), pa.array([12] * len(marks))
    model = factor_machine.fit_factor_machine(texts[:900], length[:900], y[:900])
    assert ((model.score(texts[900:], length[900:]) > 0.5) == (y[900:] > 0.5)).mean() > 0.95


def test_gradients_of_the_recurrent_network():
    """Each gradient against the slope of the loss between two close weights."""
    rng = np.random.default_rng(6)
    units = rng.integers(0, 50, (60, toxic_windows.UNITS)).astype(np.int32)
    y = np.array([1.0, 0.0, 1.0, 0.0])
    model = toxic_windows._new_model(units, np.array([0, 15, 30, 45, 60]), y, rng)
    model.gates = [tuple(p.astype(float) for p in gate) for gate in model.gates]
    model.attend, model.out, model.bias = (p.astype(float) for p in (model.attend, model.out, model.bias))
    windows = units[rng.integers(0, 60, (9, 4))]
    real = np.arange(9)[:, None] < np.array([9, 4, 1, 7])

    def loss():
        x = model.inputs(windows, y.astype(np.int64))
        p = toxic_windows._sigmoid(model.forward(np.concatenate([x @ w + b for w, _, b in model.gates], axis=-1), real))
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    moments = {}
    toxic_windows._step(model, windows, real, y, moments, 0.0)
    params = {"bias": model.bias, "out": model.out, "attend": model.attend}
    for d, gate in enumerate(model.gates):
        params |= dict(zip((f"w{d}", f"u{d}", f"b{d}"), gate, strict=True))
    for name, p in params.items():
        for at in rng.integers(0, p.size, 6):
            before = p.flat[at]
            p.flat[at] = before + 1e-5
            above = loss()
            p.flat[at] = before - 1e-5
            slope = (above - loss()) / 2e-5
            p.flat[at] = before
            assert np.isclose(moments[name][0].flat[at] * 10, slope, rtol=1e-3, atol=1e-6), name


def test_words_have_the_same_hashes_in_runs_of_any_size(texts, monkeypatch):
    words = wordbytes.split(pa.array(texts), wordbytes.LETTERS, lower=True)
    whole, parts = words.hashes(), words.hashes((2, 5))
    monkeypatch.setattr(wordbytes, "HASH_BYTES", 7)
    assert (words.hashes() == whole).all() and all((a == b).all() for a, b in zip(words.hashes((2, 5)), parts, strict=True))


def test_windows_cover_every_word():
    bounds = np.array([0, 0, 5, 5 + 64, 69 + 300])
    text, first, length = toxic_windows.windows(bounds)
    assert {i for a, n in zip(first, length) for i in range(a, a + n)} == set(range(369)) and 0 not in text


@pytest.mark.parametrize(("n", "percent", "leaf"), [(3, 90, 500_000), (5, 80, 500_000), (3, 60, 800)])
def test_similar_texts_match_brute_force(documents, monkeypatch, n, percent, leaf):
    """The small leaf makes regions split into cells and blocks."""
    monkeypatch.setattr(jaccard_regions, "LEAF_SHINGLES", leaf)
    rows, sets = documents.collect(), []
    for r in rows:
        w = re.findall(SPACED, lower(r.text))
        sets.append(set(zip(*[w[i:] for i in range(n)])) if len(w) >= n else {tuple(w)} if w else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                root = [root[j] if x == root[i] else x for x in root]
    ids = {}
    for r, k in zip(rows, root):
        ids[k] = min((x for x in (ids.get(k), r.doc_id) if x is not None), default=None)
    want = Counter((r.doc_id, len(s), ids[k] if s else r.doc_id) for r, s, k in zip(rows, sets, root))
    got = jaccard_regions.similar_documents(documents, n, percent).select("doc_id", "n_shingles", "component_id")
    assert Counter(map(tuple, got.collect())) == want
    kept = jaccard_regions.keep_first(documents, n, percent)
    assert kept.columns == documents.columns
    assert kept.count() == len({k for s, k in zip(sets, root) if s}) + sum(not s for s in sets)


def test_every_large_region_is_split_around_a_pivot(spark, monkeypatch):
    monkeypatch.setattr(jaccard_regions, "LEAF_SHINGLES", 20)
    monkeypatch.setattr(jaccard_regions, "PIVOTS", 1)
    rows = [(i // 3, i, i, 10, str(i), [*range(9), 9 + i % 3]) for i in range(120)]
    sets = spark.createDataFrame(rows, "region long, a long, b long, size long, set_id string, shingles array<long>")
    links = jaccard_regions.region_links(sets.select("region", "a", "size"), sets.select("a", "b", "set_id", "shingles"), 80)
    assert {int(r.u) for r in links.collect()} == {i for i in range(120) if i % 3}


@pytest.mark.parametrize("size", [4, 8, 12])
def test_linked_sets_share_as_many_slices_as_asked(size):
    """Each set and its partner with one more shingle, also where few slices hold all shingles."""
    pairs = 5000
    grams = np.random.default_rng(5).integers(0, 1 << 63, (pairs, size + 1)).astype(np.uint64)
    sizes = np.tile([size, size + 1], pairs)
    both = np.concatenate([np.concatenate([g[:-1], g]) for g in grams])
    keys, bounds, texts, least = jaccard_regions.slice_keys(both, np.concatenate([[0], np.cumsum(sizes)]), 80)
    slicings = [[] for _ in sizes]
    for i, text in enumerate(texts):
        slicings[text].append((set(keys[bounds[i]:bounds[i + 1]].tolist()), least[i]))
    for a, b in zip(slicings[::2], slicings[1::2], strict=True):
        assert any(len(x & y) >= max(m, n) for x, m in a for y, n in b)


def test_near_copies_meet_in_one_region(spark):
    """Copies that each differ from the others in a place of their own share slices in many ways, but need to meet only once."""
    base = [f"w{i}" for i in range(200)]
    rows = [(" ".join([*base[:9 * k], f"new{k}", *base[9 * k + 1:]]),) for k in range(20)]
    members = jaccard_regions.region_members(spark.createDataFrame(rows, "text string"), 3, 90, 4000)
    assert (members.count(), members.select("region").distinct().count()) == (20, 1)


@pytest.mark.parametrize("pages", [8192, 1])
def test_every_listed_key_is_marked_and_few_others(spark, monkeypatch, pages):
    """Also where the list is longer than its bitmap was made for."""
    monkeypatch.setattr(listed_keys, "MOST_PAGES", pages)
    rows = spark.range(40_000)
    marked = listed_keys.mark_listed(rows, F.xxhash64("id"), rows.where("id % 10 = 0").select(F.xxhash64("id")))
    right, others = marked.where("_listed").agg(F.count_if(F.col("id") % 10 == 0), F.count_if(F.col("id") % 10 != 0)).first()
    assert marked.count() == 40_000 and right == 4000 and others < (1200 if pages > 1 else 6000)
    assert not listed_keys.mark_listed(rows, F.xxhash64("id"), rows.where("id < 0").select(F.xxhash64("id"))).where("_listed").count()


def test_no_documents_have_no_groups(empty):
    assert jaccard_regions.similar_documents(empty).count() == 0


def test_benchmark_windows_match_brute_force(spark, documents, texts, empty):
    passage = " ".join(re.findall(LETTERS, lower(texts[20]))[3:17])
    items = [(1, passage), (2, "Two words"), (3, None), (4, ".,!"), (1, passage), (None, passage)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = re.findall(LETTERS, lower(text))
        k = min(10, len(w))
        for i in range(len(w) - k + 1) if k else ():
            windows.setdefault(tuple(w[i:i + k]), set()).add(item)
    want = Counter()
    for r in documents.collect():
        w, hit, found = re.findall(LETTERS, lower(r.text)), set(), set()
        for k in {len(x) for x in windows}:
            for i in range(len(w) - k + 1):
                if tuple(w[i:i + k]) in windows:
                    hit |= set(range(i, i + k))
                    found |= windows[tuple(w[i:i + k])] - {None}
        want[r.doc_id, r.text, tuple(sorted(hit)), tuple(sorted(found))] += 1
    rows = benchmark_windows.with_hits(documents, benchmark).collect()
    assert Counter((r.doc_id, r.text, tuple(sorted(r._hit_words or ())), tuple(sorted(r._item_ids or ()))) for r in rows) == want
    assert benchmark_windows.drop_contaminated(documents, benchmark).count() == sum(n for k, n in want.items() if not k[2])
    cut = benchmark_windows.cut_contaminated(documents, benchmark)
    assert cut.columns == documents.columns and cut.count() == len(rows)
    assert benchmark_windows.drop_contaminated(documents, benchmark.limit(0)).count() == len(rows)
    assert benchmark_windows.with_hits(empty, benchmark).count() == 0


def test_targets_fill_up_and_taken_words_follow(spark, documents, empty):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 500), (None, 0)], "source string, size long")
    targets = {r.source: r.target for r in source_mixture.source_targets(sizes).collect()}
    assert targets["b"] == 20 and targets[None] == 0 and np.isclose(sum(targets.values()), 1.5 * 1510)
    packed = source_mixture.pack(documents)
    spans = source_mixture.taken_spans(packed, source_mixture.fill_slots(source_mixture.source_targets(packed), 8), 8)
    taken = {r.source: r.n for r in spans.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    for r in source_mixture.source_targets(packed).collect():
        assert abs(taken.get(r.source, 0) - r.target) <= 16
    mixed = source_mixture.mix_documents(documents, 8)
    assert mixed.columns == documents.columns
    assert sum(len(re.findall(SPACED, r.text)) for r in mixed.collect()) == sum(taken.values())
    assert source_mixture.mix_documents(empty).count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_blocks_are_shuffled_without_repeats_or_runs(spark, size):
    numbers = spark.range(size).select("id", *[source_mixture.shuffled(F.col("id"), F.lit(size), F.lit(k)).alias(k) for k in "ab"])
    rows = sorted(map(tuple, numbers.collect()))
    for order in ([r[1] for r in rows], [r[2] for r in rows]):
        assert sorted(order) == list(range(size))
        if size == 1000:  # the first half is spread evenly, and next numbers are at no fixed distance
            assert all(30 <= sum(100 * k <= x < 100 * (k + 1) for x in order[:500]) <= 70 for k in range(10))
            assert Counter(np.diff(order).tolist()).most_common(1)[0][1] < 12
    assert size < 1000 or sum(a == b for _, a, b in rows) < 10


def test_words_taken_match_a_walk_through_the_blocks(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    packed = source_mixture.pack(spark.read.parquet(f"{tmp_path}/documents.parquet"))
    owners = {}
    for r in packed.where("size > 0").orderBy("source", "start").collect():
        owners.setdefault(r.source, []).extend([(r.doc_id, r.start)] * r.size)
    taken = Counter()
    for slot in source_mixture.fill_slots(source_mixture.source_targets(packed)).collect():
        taken.update((slot.source, *x) for x in owners[slot.source][slot.block * 256:(slot.block + 1) * 256])
    want = Counter((r.doc_id, r.size, taken[r.source, r.doc_id, r.start] if r["size"] else 0) for r in packed.collect())
    got = source_mixture.source_mixture(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r["size"], r.taken) for r in got) == want and all(r.taken <= 2 * r["size"] for r in got)


def test_small_sources_reach_their_targets(spark):
    rows = [(1, "w " * 50, "a"), (2, "w " * 300, "b"), (3, "w " * 9000, "c")]
    packed = source_mixture.pack(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    targets = source_mixture.source_targets(packed)
    taken = source_mixture.taken_spans(packed, source_mixture.fill_slots(targets)).groupBy("source").agg(F.sum("n").alias("n"))
    got = {r.source: (r.target, r.n) for r in targets.join(taken, "source", "left").collect()}
    assert got["a"] == (100, 100) and got["b"] == (600, 600) and abs(got["c"][0] - got["c"][1]) <= 256


def test_each_partition_of_the_mix_is_a_shard(spark, monkeypatch):
    monkeypatch.setattr(source_mixture, "SHARD_BLOCKS", 25)
    texts = {i: " ".join(f"{i}-{k}" for k in range(i * 7 % 40 + 1)) for i in range(60)}
    rows = spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in texts.items()], "doc_id long, text string, source string")
    packed = source_mixture.pack(rows)
    slots = source_mixture.fill_slots(source_mixture.source_targets(packed), 8)
    spans = source_mixture.taken_spans(packed, slots, 8).join(packed.select("source", "start", "doc_id", "size").where("size > 0"), ["source", "start"])
    uses = {}
    for r in spans.collect():
        uses.setdefault((r.doc_id, r.repeat), []).append((r.first, r.n, r.shard))
    # a use of a document is one text, in the shard drawn for its first words
    want = Counter((min(u)[2], " ".join(f"{i}-{k}" for first, n, _ in sorted(u) for k in range(first, first + n))) for (i, _), u in uses.items())
    mixed = source_mixture.mix_documents(rows, 8).withColumn("shard", F.spark_partition_id()).collect()
    assert Counter((r.shard, r.text.strip()) for r in mixed) == want and len({s for s, _ in want}) > 3


def test_tokens_keep_the_order_and_the_shards_of_a_written_mix(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(source_mixture, "SHARD_BLOCKS", 25)
    monkeypatch.setattr(coded_tokens, "SHARD_DOCUMENTS", 20)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {i: " ".join(f"{i}-{k}" for k in range(i * 7 % 40 + 1)) for i in range(60)}
    rows = spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in texts.items()], "doc_id long, text string, source string")
    source_mixture.mix_documents(rows, 8).write.parquet(f"{tmp_path}/mix")
    place = {"file": F.col("_metadata.file_name"), "row": F.col("_metadata.row_index")}
    mix = spark.read.parquet(f"{tmp_path}/mix")
    coded_tokens.write_tokens(mix, f"{tmp_path}/out", path, order=place)
    want = sorted(tuple(r) for r in mix.select(place["file"], place["row"], "text").collect())
    tokenizer = Tokenizer.from_file(path)
    got = coded_tokens.read_tokens(spark, f"{tmp_path}/out").orderBy("start").collect()
    assert [r.ids for r in got] == [[*tokenizer.encode(t, add_special_tokens=False).ids, 2] for _, _, t in want]
    blocks = spark.read.parquet(f"{tmp_path}/out/blocks").orderBy("shard", "first").collect()
    parts = {}
    for block, (file, *_) in zip(blocks, want, strict=True):
        parts.setdefault(file, set()).add(block.shard)
    assert len({b.shard for b in blocks}) > 1 and all(len(p) == 1 for p in parts.values())


def test_preferences_share_their_longest_prefix(spark):
    schema = "pair_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, "user", None), (3, 0, "user", "only here")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "no"), (1, 2, "user", "why"), (2, 0, "user", None)]
    rows = {r.pair_id: r for r in preference_format.format_preferences(
        spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert rows[1].prompt == "<|user|>\nhi\n" and [x.learn for x in rows[1].rejected] == [True, False]
    assert rows[1].chosen[0].text == "<|assistant|>\nyes\n"
    assert rows[2].prompt_turns == 1 and rows[2].chosen == [] and rows[3].rejected is None


def test_preferences_of_odd_rows(spark):
    """Null ids, rows that are there twice, equal turn numbers and empty tables."""
    schema = "pair_id long, turn long, role string, text string"
    table = lambda rows: spark.createDataFrame(rows, schema)
    chosen = table([(None, 0, "user", "a"), (None, 1, "assistant", "b"), (1, 0, "user", "x"), (1, 0, "user", "x"), (1, 0, "assistant", "y")])
    rejected = table([(None, 0, "user", "a"), (1, 0, "assistant", "y"), (1, 0, "user", "x")])
    rows = {r.pair_id: r for r in preference_format.format_preferences(chosen, rejected).collect()}
    assert set(rows) == {None, 1} and rows[None].prompt_turns == 1 and rows[None].rejected == []
    assert rows[1].prompt_turns == 2 and [x.text for x in rows[1].chosen] == ["<|user|>\nx\n"]
    alone = preference_format.format_preferences(chosen, table([])).collect()
    assert len(alone) == 2 and all(r.prompt == "" and r.rejected is None for r in alone)
    assert preference_format.format_preferences(table([]), table([])).count() == 0


def test_edited_notices_are_found_on_close_diagonals(spark, documents, empty):
    notice = license_diagonals.NOTICES[0][1].replace("any person obtaining", "natural persons with").upper()
    rows = [(1, f"some code {notice} more"), (2, "Under the MIT\nlicense; mit license"), (3, None), (4, notice[:60])]
    found = {r.doc_id: r for r in license_diagonals.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].labels == "mit" and found[1].base_labels == "" and 0.6 <= found[1].score < 1
    assert (found[2].n_base, found[2].first_word, found[2].last_word, found[2].score) == (2, 2, 4, 1.0)
    assert found[3].n_words == 0 and found[4].labels == ""
    assert license_diagonals.scan_licenses(documents).count() == documents.count()
    assert license_diagonals.scan_licenses(empty).count() == 0


def test_phrases_match_a_search_by_words(spark):
    rng = random.Random(8)
    parts = [*license_diagonals.PHRASES, "GNU", "general", "license,", "mit", "cc", "-by-", "é"]
    rows = [(i, rng.choice([" ", "\n", "-"]).join(rng.choice(parts) for _ in range(rng.randrange(30)))) for i in range(200)]
    got = {r.doc_id: r for r in license_diagonals.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        w = re.findall(LETTERS, lower(text))
        at = [(k, label) for phrase, label in license_diagonals.PHRASES.items() for k in range(len(w)) if w[k:k + len(phrase.split())] == phrase.split()]
        places = [k for k, _ in at]
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) == (
            len(w), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at})))
        assert set(filter(None, got[i].base_labels.split(","))) <= set(got[i].labels.split(","))


def test_archives_round_trip_with_revisits(spark, tmp_path):
    same = "<p>é\r\n\r\nWARC/1.1\r\n" + "x" * 100
    rows = [(5, "u5", same), (3, "u3", same), (9, "u\n9", same), (7, "u7", None), (8, "u8", ""), (4, "u4", "short"), (6, None, "short")]
    spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r for r in warc_captures.archived_pages(spark, str(tmp_path)).collect()}
    assert warc_captures.archived_pages(spark, str(tmp_path)).count() == 8
    assert [got[i].refers_to for i in (3, 5, 9, 4, 6, 7)] == [None, 3, 3, None, None, None]
    for page, _, html in rows:
        data = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())


def archive_record(kind, name, block, *headers):
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {name}", *headers, f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_payloads_begin_after_http_headers_of_any_length():
    """The cookies are made up for the test."""
    http = "Content-Type: application/http; msgtype=response"
    head = b"HTTP/1.1 200 OK\r\n" + b"Set-Cookie: made=up\r\n" * 500
    archive = archive_record("response", "<r:1>", head + b"\r\nbody\r\n\r\nend", http) + archive_record("response", "<r:2>", head, http)
    batch = pa.RecordBatch.from_pydict({"content": [archive]})
    rows = [r for b in warc_captures._parse(iter([batch]), True) for r in b.to_pylist()]
    assert [r["payload"] for r in rows] == [b"body\r\n\r\nend", b""]
    assert rows[0]["digest"] == hashlib.sha256(b"body\r\n\r\nend").hexdigest() and rows[0]["payload_bytes"] == 11


def test_archives_from_elsewhere(spark, tmp_path):
    """Revisits without an HTTP head or a length in it, one gzip member per record, and an archive that was cut off."""
    http = "Content-Type: application/http; msgtype=response"
    records = [archive_record("warcinfo", "<i:1>", b"software: made up"), archive_record("revisit", "<r:1>", b"", "WARC-Payload-Digest: sha256:ab"),
               archive_record("revisit", "<r:2>", b"HTTP/1.1 304 Not Modified\r\n\r\n", http), archive_record("response", "<r:3>", b"HTTP/1.1 200 OK\r\n\r\nbody", http)]
    whole = b"".join(gzip.compress(r) for r in records)
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(whole)
    (tmp_path / "in/b.warc.gz").write_bytes(whole[:-12])
    (tmp_path / "in/c.warc").write_bytes(b"".join(records)[:-12])
    got = Counter((r.record_id, r.payload_bytes, r.payload) for r in warc_captures.read_archives(spark, str(tmp_path / "in")).collect())
    one = {("<i:1>", 17, b"software: made up"): 3, ("<r:1>", None, b""): 3, ("<r:2>", None, b""): 3, ("<r:3>", 4, b"body"): 1}
    assert got == one
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/none/pages.parquet")
    assert not warc_captures.archived_pages(spark, f"{tmp_path}/none").count()


def test_captures_find_companions_that_either_record_names(spark, tmp_path):
    to = "WARC-Concurrent-To: {}".format
    (tmp_path / "made.txt").write_bytes(b"".join([
        archive_record("response", "<r:1>", b"", to("<q:1>"), to("<m:1>")), archive_record("request", "<q:1>", b""),
        archive_record("metadata", "<m:1>", b""), archive_record("response", "<r:2>", b""),
        archive_record("request", "<q:2>", b"", to("<r:2>")), archive_record("response", "<r:3>", b"")]))
    found = warc_captures.assemble_captures(warc_captures.read_archives(spark, str(tmp_path)))
    got = {tuple(r) for r in found.select("record_id", "request.record_id", "metadata.record_id").collect()}
    assert got == {("<r:1>", "<q:1>", "<m:1>"), ("<r:2>", "<q:2>", None), ("<r:3>", None, None)}


@pytest.mark.parametrize("counts", [[], [5], [3, 0, 1], [2 ** i for i in range(40)], [1] * 3000])
def test_code_lengths_are_limited_and_complete(counts):
    lengths = coded_tokens.code_lengths(np.array(counts, dtype=np.int64))
    used = lengths[lengths > 0]
    assert (lengths > 0).sum() == np.count_nonzero(counts) and (used <= coded_tokens.MOST_BITS).all()
    assert len(used) < 2 or (0.5 ** used).sum() == 1


def test_token_files_round_trip(spark, documents, empty, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded_tokens.write_tokens(documents, f"{tmp_path}/out", path)
    tokenizer = Tokenizer.from_file(path)
    want = Counter((r.doc_id, tuple([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2])) for r in documents.collect())
    rows = coded_tokens.read_tokens(spark, f"{tmp_path}/out").orderBy("start").collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in rows) == want
    at = 0
    for r in rows:
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes()))
        at += r.n_tokens
    assert [r.doc_id for r in rows if r.doc_id is not None] == sorted(r.doc_id for r in rows if r.doc_id is not None)
    coded_tokens.write_tokens(empty, f"{tmp_path}/none", path)
    assert coded_tokens.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_ids_equal_those_of_the_library(monkeypatch):
    """Special tokens within texts, and a store of pieces that starts over."""
    monkeypatch.setattr(coded_tokens.Pieces, "MOST", 300)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        known = coded_tokens.Pieces(f.read())
    rng = random.Random(5)
    parts = ["<|endoftext|>", " <|endoftext|> ", "a", " b", "  ", "\n", "don't", " é", "\u3000", "<|end", "12", " $"]
    for _ in range(20):
        texts = ["".join(rng.choice([*parts, f" {rng.randrange(10_000)}"]) for _ in range(rng.randrange(40))) for _ in range(20)]
        ids, bounds = coded_tokens.token_ids(pa.array(texts), known, 2)
        got = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        assert got == [[*known.tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts]


def test_known_pieces_take_bounded_memory(monkeypatch):
    """Text without spaces is one long piece, so the ids count too; and few pieces are with the tokenizer at once."""
    monkeypatch.setattr(coded_tokens.Pieces, "MOST_IDS", 2_000, raising=False)
    monkeypatch.setattr(coded_tokens.Pieces, "ENCODED", 7, raising=False)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        known = coded_tokens.Pieces(f.read())
    whole, at_once = known.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            at_once.append(len(texts))
            return whole.encode_batch_fast(texts, **options)

    known.tokenizer = Counting()
    for i in range(20):
        texts = [f"{i}-" + "日本x" * 200, " ".join(f"w{i}q{j}" for j in range(20))]
        ids, bounds = coded_tokens.token_ids(pa.array(texts), known, 2)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [[*whole.encode(t, add_special_tokens=False).ids, 2] for t in texts]
        assert known.n_ids <= 2_000 + len(ids)
    assert max(at_once) <= 7


def test_runs_without_phrases_keep_the_column_types():
    columns = [license_diagonals._phrase_columns(pa.RecordBatch.from_pydict({"text": [text]})) for text in ("no phrase", "mit license")]
    assert columns[0][-1].type == columns[1][-1].type == pa.list_(pa.string())
