"""Toxicity, language and mixing models on made-up texts and held-out documents."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from draftscope.llm import languages, mixing, toxicity
from draftscope.sources.tables import read_table
from tests.llm.tables import documents, without_id

# Made up: "grumpf" stands for any insult.
WORDS = "river stone lamp chair green paper cloud seven window garden".split()


def sentences(seed, n):
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(WORDS, 6)) for _ in range(n)]


@pytest.fixture(scope="module")
def toxic_model(spark):
    texts, toxic = [], []
    for i in range(240):
        text = sentences(i, 5)
        if i % 4 == 0:
            text[i % 5] += " grumpf you"
        texts.append(". ".join(text) + ".")
        toxic.append(int(i % 4 == 0))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i + 1, 1, t) for i, t in enumerate(toxic)] + [(None, 1, 1), (5, 0, None)], "doc_id long, quality int, toxic int")
    return toxicity.fit(toxicity.examples(docs, labels))


def test_a_language_with_long_texts_only_is_learned(spark):
    long = "ⴰⵣⵓⵍ ⴼⵍⵍⴰⵡⵏ " * 3_000
    docs = documents(spark, ["plain words of one language " * 20] * 5 + [long] * 2, ["en"] * 5 + ["zgh"] * 2)
    assert languages.fit(docs).languages == ["en", "zgh"]


def test_toxic_sentences_are_found_in_place(spark, toxic_model):
    text = "Ääh, green paper. Window lamp Grumpf stone! Cloud seven."
    docs = documents(spark, [text, "green paper. cloud", "", None, "...", "lamp stone. " * 5_000]).union(without_id(spark, text))
    rows = {r.doc_id: r for r in toxicity.score(docs, toxic_model).collect()}
    (found,) = rows[1].offending
    assert text[found.start : found.end] == "Window lamp Grumpf stone"
    assert [rows[i].predicted for i in (1, 2, 3, 4, 5, 6, None)] == [1, 0, 0, 0, 0, 0, 1]
    assert rows[3].score == rows[4].score == rows[5].score == 0
    kept = toxicity.without_toxic(docs, toxic_model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 4, 5, 6}
    assert toxicity.score(docs.limit(0), toxic_model).collect() == []


@pytest.mark.parametrize("letters, insult, stop", [("山川石木水火土金天地", "虫虫鬼", "。"), ("กขคงจฉชซฌญ", "ฮฬฮฬ", "\n"), ("абвгдежзик", "щъыэюя", ". ")])
def test_toxic_words_are_found_inside_long_runs(spark, letters, insult, stop):
    # Made up: random letters, and an insult that no language has.
    rng = np.random.default_rng(3)
    lines = [["".join(rng.choice(list(letters), 24)) for _ in range(4)] for _ in range(240)]
    for i in range(0, 240, 3):
        lines[i][2] = lines[i][2][: 10 + i % 9] + insult + lines[i][2][10 + i % 9 :]
    docs = documents(spark, [stop.join(text) for text in lines])
    labels = spark.createDataFrame([(i + 1, int(i % 3 == 0)) for i in range(160)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.score(docs, toxicity.fit(toxicity.examples(docs, labels))).collect()}
    assert [rows[i + 1].predicted for i in range(160, 240)] == [int(i % 3 == 0) for i in range(160, 240)]
    (found,) = rows[163].offending
    assert stop.join(lines[162])[found.start : found.end] == lines[162][2]


def test_without_labels_nothing_is_toxic(spark):
    docs = documents(spark, ["grumpf"])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(docs, toxicity.fit(toxicity.examples(docs, labels))).first().score == 0


def test_an_id_gives_one_example_however_many_rows_share_it(spark):
    docs = documents(spark, ["b", "c"])
    labels = spark.createDataFrame([(1, 0, 1), (2, 0, 0), (2, 0, 0)], "doc_id long, quality int, toxic int")
    found = toxicity.examples(docs.union(docs).union(docs.withColumn("text", F.lit("a"))), labels).collect()
    assert sorted((r.text, r.toxic) for r in found) == [("a", 0), ("a", 1)]


def test_held_out_toxicity(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = toxicity.toxicity_of_documents(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id")
    n = {(r.toxic, r.predicted): r["count"] for r in rows.groupBy("toxic", "predicted").count().collect()}
    assert n[1, 1] / (n[1, 1] + n.get((1, 0), 0)) > 0.85
    assert n.get((0, 1), 0) / (n[0, 0] + n.get((0, 1), 0)) < 0.03


def test_held_out_languages(spark, small_dir):
    rows = languages.languages_of_documents(spark, small_dir).where("held_out").join(read_table(spark, small_dir, "documents"), "doc_id")
    assert rows.where("lang = lang_pred").count() / rows.count() > 0.97


def test_language_rows(spark):
    english, german = "the quick brown fox jumps over the lazy dog ", "der schnelle braune fuchs springt über den faulen hund "
    texts = [english * 3, german * 3] * 8 + ["123 !?", "", None, "the dog jumps", "der hund springt", "the lazy fox " * 20_000]
    docs = documents(spark, texts, ["en", "de"] * 8 + [None] * 6)
    trees = languages.fit(docs)
    rows = [r for r in sorted(languages.identify(docs, trees).collect(), key=lambda r: r.doc_id)]
    assert [r.lang_pred for r in rows] == ["en", "de"] * 8 + ["und"] * 3 + ["en", "de", "en"]
    assert all(0 <= r.score <= 1 for r in rows)
    none = languages.fit(docs.where("lang is null"))
    assert {r.lang_pred for r in languages.identify(docs, none).collect()} == {"und"}


def test_next_byte_probabilities_sum_to_one(spark):
    trees = languages.fit(documents(spark, ["abracadabra abracadabra " * 5, "banana ananas " * 5], ["x", "y"]))
    contexts, k = trees.cell.shape
    bits = trees.cost(np.repeat(np.arange(contexts), k), np.tile(np.arange(k), contexts))
    assert (trees.cell < 0).any()
    assert np.allclose(np.exp2(-bits.astype(float)).reshape(contexts, k, 2).sum(axis=1), 1, atol=1e-4)


def plain_code_length(text, learned):
    """Bits of a text by prediction by partial matching, one byte at a time."""
    gap = "\n\n\n"
    every = (gap + gap.join(t for texts in learned.values() for t in texts) + gap).encode()
    alphabet = sorted(set(every))
    follows = {}
    for lang, texts in learned.items():
        data = (gap + gap.join(texts) + gap).encode()
        for i in range(3, len(data)):
            for n in range(4):
                follows.setdefault((lang, data[i - n : i]), Counter())[data[i]] += 1
    kept = {c for _, c in follows if len(c) < 3 or sum(follows.get((lang, c), Counter()).total() for lang in learned) >= languages.MIN_SEEN}

    def chances(lang, context):
        counts = follows.get((lang, context), Counter())
        if not context:
            # One more for every byte, and one for all bytes that no text holds.
            total = counts.total() + len(alphabet) + 1
            return {b: (counts[b] + 1) / total for b in alphabet}, 1 / total
        lower, other = chances(lang, context[1:])
        if context not in kept or not counts:
            return lower, other
        left = other + sum(p for b, p in lower.items() if b not in counts)
        escape = len(counts) / (counts.total() + len(counts))
        found = {b: (1 - escape) * counts[b] / counts.total() if b in counts else escape * p / left for b, p in lower.items()}
        return found, escape * other / left

    data = (gap + text).encode()
    return [-sum(math.log2(chances(lang, data[i - 3 : i])[0][data[i]]) for i in range(3, len(data))) for lang in sorted(learned)]


def test_code_lengths_match_a_plain_computation(spark):
    learned = {"x": ["abracadabra abracadabra " * 3, "cab"], "y": ["banana ananas band " * 4]}
    texts = [(t, lang) for lang, own in learned.items() for t in own]
    trees = languages.fit(documents(spark, [t for t, _ in texts], [lang for _, lang in texts]).coalesce(1))
    asked = ["abra banana", "dnsr", "cabbed".replace("e", ""), "a"]
    found = languages.code_lengths(trees, [t.encode() for t in asked])
    assert np.allclose(found, [plain_code_length(t, learned) for t in asked], rtol=1e-4)


def test_many_languages_make_a_small_model(spark):
    # Made up: fifty languages, each with letters of its own.
    rng = np.random.default_rng(4)
    letters = [[chr(0x400 + 40 * i + j) for j in range(30)] for i in range(50)]
    texts = [" ".join("".join(rng.choice(own, 5)) for _ in range(1_500)) for own in letters for _ in range(2)]
    names = [f"l{i // 2:02}" for i in range(100)]
    trees = languages.fit(documents(spark, texts, names))
    size = sum(a.nbytes for a in (trees.node, trees.cell, trees.bits, trees.shorter, trees.escapes))
    assert len(trees.languages) == 50 and size < 100_000_000
    asked = ["".join(own[:20]) for own in letters]
    assert list(languages.code_lengths(trees, [t.encode() for t in asked]).argmin(axis=1)) == list(range(50))


def test_rates_meet_the_targets(spark):
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(list("abc " if i % 3 else "xyz "), 200)) for i in range(300)]
    docs = documents(spark, texts + ["", None])
    labelled = docs.where("doc_id <= 300").select("doc_id", F.when(F.col("doc_id") % 3 == 1, "late").otherwise("early").alias("domain"))
    rates = mixing.document_rates(docs, labelled, {"late": 0.6}).cache()
    late = F.col("memberships")["late"]
    total = rates.agg(F.sum(F.col("tokens") * F.col("rate") * late).alias("late"), F.sum("tokens").alias("all")).first()
    assert abs(total.late / total.all - 0.6) < 0.01
    assert rates.where("rate < 0 or copies not in (floor(rate), ceil(rate))").count() == 0
    mixed = mixing.resampled(docs.union(without_id(spark, "x")), rates)
    assert mixed.columns == docs.columns and mixed.count() == rates.agg(F.sum("copies")).first()[0] + 1


def members(spark, seed=2):
    """Made-up memberships of 400 documents in three domains."""
    rng = np.random.default_rng(seed)
    p = rng.dirichlet([0.4, 0.3, 0.2], 400)
    tokens = rng.integers(0, 500, 400)
    rows = [(i, int(t), [float(v) for v in row]) for i, (t, row) in enumerate(zip(tokens, p))]
    return p, tokens, spark.createDataFrame(rows, "doc_id long, tokens long, posteriors array<double>").cache()


def test_rates_match_a_direct_solution(spark):
    p, tokens, frame = members(spark)
    present = tokens @ p
    wanted = present.sum() * np.array([0.35, 0.35, 0.3])
    steps, gaps = mixing.solve(frame, ["a", "b", "c"], {"a": 0.35, "b": 0.35, "c": 0.3})
    rates = mixing._rates(p, steps)
    direct = 1 - p @ np.linalg.solve((p * tokens[:, None]).T @ p, present - wanted)
    assert direct.min() > 0 and np.allclose(rates, direct, atol=0.02) and np.abs(gaps).max() < mixing.TOLERANCE


def test_descent_ends_with_the_gaps_of_targets_that_cannot_be_met(spark):
    # Two domains that no text tells apart cannot get different shares.
    frame = spark.createDataFrame([(i, 10, [0.5, 0.5]) for i in range(20)], "doc_id long, tokens long, posteriors array<double>")
    _, gaps = mixing.solve(frame, ["a", "b"], {"a": 0.8, "b": 0.2})
    assert np.allclose(gaps, [-0.6, 0.6], atol=0.01)


def test_balanced_targets():
    low = mixing.LOW_QUALITY
    wanted = mixing.balanced({"en": 800.0, "fr": 100.0, low: 100.0})
    assert np.isclose(wanted[low], 30) and wanted["en"] > 800 and wanted["fr"] / wanted["en"] > 100 / 800
    assert np.isclose(mixing.balanced({"en": 1e9, "fr": 1.0})["fr"], mixing.MAX_REPEATS)
    assert mixing.balanced({low: 5.0}) == {low: 5.0} and mixing.balanced({"en": 0.0}) == {"en": 0.0}


def test_every_domain_of_the_documents_meets_its_target(spark, small_dir):
    rates = mixing.mixed_documents(spark, small_dir)
    assert all(abs(gap) < mixing.TOLERANCE for gap in rates.first().gaps.values()) and len(rates.first().gaps) == 5


def test_a_clean_corpus_passes_the_mixing_stage_unchanged(spark, scratch):
    rng = np.random.default_rng(0)
    for name, every in (("clean", 100), ("poor", 5)):
        texts = [" ".join("".join(rng.choice(list("xyz" if i % every == 0 else "abc"), 5)) for _ in range(40)) for i in range(400)]
        docs = documents(spark, texts)
        labels = docs.select("doc_id", F.when((F.col("doc_id") - 1) % every == 0, 0).otherwise(1).alias("quality"))
        labels.write.parquet(f"{scratch}/{name}/labels.parquet")
        mixed = corpus_pipeline.mix_domains(spark, docs, f"{scratch}/{name}").groupBy("text").count().collect()
        poor = sum(r["count"] for r in mixed if "x" in r.text)
        if name == "clean":
            assert len(mixed) == 400 and all(r["count"] == 1 for r in mixed)
        else:
            assert poor < 30


def test_without_labels_all_rates_are_one(spark):
    docs = documents(spark, ["a", None])
    labelled = spark.createDataFrame([], "doc_id long, domain string")
    assert [(r.rate, r.copies, r.memberships) for r in mixing.document_rates(docs, labelled, {}).collect()] == [(1.0, 1, {})] * 2
    assert mixing.document_rates(docs.limit(0), labelled, {}).collect() == []
