"""Corpus operators against brute-force versions, on small texts made up for the tests."""

import math
import os
import random
import zlib
from array import array
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from incidentlab.llm import (backoff_scores, decontamination, domain_ratio, language, near_duplicates, queries,
                             rule_ensemble, source_mix, token_counts, token_store, toxicity)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, fingerprint int"


def _texts(n=60, seed=1):
    rng = random.Random(seed)
    vocabulary = ["alpha", "Beta", "gamma,", "delta.", "é", "42", "km", "漢字", "x" * 40, "&&", "the", "of"]
    texts = [rng.choice([" ", "\n", "  ", " \n "]).join(rng.choices(vocabulary, k=rng.randint(1, 60)))
             for _ in range(n)]
    return [None, "", " \n\t", "a", "word " * 5000, *texts, *texts[:10]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None][i % 2], ["a", "b", None][i % 3], 0, "s", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[7], (None, "no id at all", "en", "a", 0, "s", 1)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_store_round_trip(spark, docs, nothing, tokenizer, tmp_path):
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(tokenizer)
    token_store.write_token_store(docs, tokenizer, str(tmp_path / "s"), segment_tokens=500)
    found = token_store.read_token_store(spark, str(tmp_path / "s")).orderBy("start").collect()
    rows = docs.collect()
    expected = Counter((r["doc_id"], array("I", model.encode(r["text"] or "", add_special_tokens=False).ids + [2])
                        .tobytes()) for r in rows)
    assert Counter((r["doc_id"], bytes(r["ids"])) for r in found) == expected
    start = 0
    for r in found:
        assert r["start"] == start
        start += r["n_tokens"]
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in found]
    assert ids == sorted(ids)
    digest = {(r["start"], r["ids_crc32"]) for r in token_store.token_digests(spark, str(tmp_path / "s")).collect()}
    assert digest == {(r["start"], zlib.crc32(r["ids"])) for r in found}
    token_store.write_token_store(nothing, tokenizer, str(tmp_path / "e"))
    assert token_store.read_token_store(spark, str(tmp_path / "e")).count() == 0


def test_any_token_is_read_directly():
    ids = np.random.RandomState(0).randint(0, 1 << 20, 3000).astype(np.uint32)
    levels = token_store.pack(ids)
    assert len(levels) == 3 and (token_store.unpack(levels) == ids).all()
    assert [token_store.token_at(levels, i) for i in range(len(ids))] == ids.tolist()


def test_piecewise_encoding_equals_whole_texts(tokenizer):
    from tokenizers import Tokenizer
    with open(tokenizer, encoding="utf-8") as f:
        encoder, model = token_store.TextEncoder(f.read(), 2), Tokenizer.from_file(tokenizer)
    rng = random.Random(3)
    parts = ["a", "ñ", " ", "  ", "\n", "\xa0", "1", "'s", "!", ".", "<|endoftext|>", "漢", "\x1c", "Wort"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert array("I", ids).tobytes() == ids and list(np.frombuffer(ids, np.uint32)) == \
            model.encode(text, add_special_tokens=False).ids + [2], repr(text)


def test_covering_masks_miss_no_pair():
    masks = near_duplicates.covering_masks(4)
    assert len(masks) == 31
    for bits in combinations(range(0, 64, 3), 4):
        assert any(not any(m >> b & 1 for b in bits) for m in masks)


def test_near_duplicates_match_all_pairs(spark, docs, nothing):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = base + [b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 5))) for b in base * 6]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    labels = {r["fingerprint"]: r["label"] for r in near_duplicates.linked_fingerprints(
        spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")).collect()}
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in combinations(set(prints), 2):
        if (a ^ b).bit_count() <= 4:
            root[find(a)] = find(b)
    groups = [labels.get(s, s) for s in signed]
    assert len(set(zip(groups, map(find, prints)))) == len(set(groups)) == len(set(map(find, prints)))
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(found) == docs.count()
    assert {r["component_id"] for r in found if r["doc_id"] in (0, 1, 2)} == {0}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("doc_id = 7").count() <= 1
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_base_statistics(docs, nothing, spark):
    from pyspark.sql import functions as F
    found = domain_ratio.score_documents(docs.withColumn("trusted", F.col("doc_id") % 2 == 0)).collect()
    texts = {r["doc_id"]: (r["text"] or "") for r in docs.collect()}
    assert len(found) == docs.count()
    for r in found:
        text = texts[r["doc_id"]]
        words = text.encode().split()
        lines = [x for x in text.split("\n") if x.encode().strip()]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        count = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 5)}
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))
        assert not (r["kept"] and r["base_failed"])
    assert domain_ratio.score_documents(nothing.withColumn("trusted", F.lit(True))).count() == 0


def test_junk_falls_below_trusted_text(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    good = [(i, " ".join(rng.choices(words, k=80)), i < 150) for i in range(200)]
    bad = [(1000 + i, " ".join(w + "%%%" for w in rng.choices(words, k=80)), False) for i in range(40)]
    kept = {r["doc_id"]: r["kept"] for r in domain_ratio.score_documents(
        spark.createDataFrame(good + bad, "doc_id bigint, text string, trusted boolean"), trusted_kept=0.95).collect()}
    assert not any(kept[d[0]] for d in bad) and sum(kept[d[0]] for d in good) > 170


def test_all_good_documents_are_trusted(spark):
    labels = spark.range(30_000).selectExpr("id AS doc_id", "CAST(id % 10 > 0 AS INT) AS quality")
    found = queries.trusted_documents(spark.range(40_000).selectExpr("id AS doc_id"), labels.union(labels))
    assert found.count() == 40_000 and found.where("trusted").count() == 27_000


def test_mix_reaches_targets(spark, docs, nothing):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 300), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = source_mix.mix_sources(table).collect()
    assert len(found) == 400 and all(r["taken"] <= 3 * r["size"] for r in found)
    targets = {r["source"]: r["target"] for r in found}
    taken = Counter()
    for r in found:
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - t) <= 0.01 * t + 5 for s, t in targets.items())
    assert math.isclose(sum(targets.values()), sum(r["size"] for r in found))
    assert sorted(map(str, found)) == sorted(map(str, source_mix.mix_sources(table.repartition(5)).collect()))
    assert source_mix.mixed_documents(docs).columns == docs.columns
    assert source_mix.mix_sources(docs).count() == docs.count()
    assert source_mix.mix_sources(nothing).count() == 0


@pytest.mark.parametrize("slots", [16, 1 << 18])
def test_small_sources_reach_their_targets(spark, slots):
    rows = [(i, "w " * 500, "large") for i in range(400)] + [(1000 + i, "w " * 7, f"small{i % 3}") for i in range(9)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = source_mix.mix_sources(table, slots=slots).collect()
    assert all(r["taken"] == 21 for r in found if r["source"] != "large")
    assert sum(r["taken"] for r in found) == sum(r["size"] for r in found)


def test_mix_takes_what_its_slots_take(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "a", "a", "b", None])) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    sizes = source_mix.word_sizes(docs)
    targets = source_mix.source_targets(sizes)
    schedule = source_mix.block_schedule(targets, slots=60)
    placed = source_mix.place_documents(sizes)

    def taken(slots):
        parts = source_mix.scheduled_parts(placed, targets, slots)
        return {r["doc_id"]: r["n"] for r in parts.groupBy("doc_id").agg({"taken": "sum"}).toDF("doc_id", "n").collect()}

    streams = {}
    for r in placed.orderBy("_end", "size").collect():
        streams.setdefault(r["stream"], []).extend([r["doc_id"]] * r["size"])
    walked = Counter()
    for slot in (slots := schedule.collect()):
        words = streams[slot["stream"]]
        walked.update(words[i % len(words)] for i in range(slot["start"], slot["start"] + slot["words"]))
    assert taken(schedule) == {i: walked[i] for i, _, _ in rows}
    gone = slots[7]
    without = taken(schedule.where(f"slot != {gone['slot']}"))
    assert sum(without.values()) == sum(walked.values()) - gone["words"]


def test_mix_comes_in_slot_order(spark):
    rows = [(i, "w " * 10, "ab"[i % 2]) for i in range(400)]
    found = source_mix.mixed_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    # Source a has five of seven parts of the mix, everywhere.
    for at in range(0, 400, 50):
        assert abs(sum(r["source"] == "a" for r in found[at:at + 50]) - 50 * 5 / 7) < 4


def test_long_document_is_taken_in_part(spark):
    rows = [(1, " \n" + "one  two\n" * 500, "a"), (2, "w " * 1000, "b"), (3, "w " * 1000, "c")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    planned = {r["doc_id"]: r["taken"] for r in source_mix.mix_sources(table).collect()}
    found = Counter()
    for r in source_mix.mixed_documents(table).collect():
        assert rows[r["doc_id"] - 1][1].startswith(r["text"])
        found[r["doc_id"]] += len(r["text"].split())
    assert found == planned and planned[3] == 375


def test_every_part_of_the_schedule_is_near_the_targets(spark):
    targets = spark.createDataFrame([("0a", 100_000, 60_000.0), ("0b", 20_000, 59_970.0), ("0c", 10, 30.0)],
                                    "stream string, source_size bigint, target double")
    slots = sorted(source_mix.block_schedule(targets, slots=1000).collect())
    for end in [*range(100, len(slots), 100), len(slots)]:
        taken = Counter()
        for r in slots[:end]:
            assert r["start"] == taken[r["stream"]]
            taken[r["stream"]] += r["words"]
        assert abs(taken["0a"] - 60_000 * end / len(slots)) < 400 and taken["0c"] > 30 * end / len(slots) - 6
    assert taken == {"0a": 60_000, "0b": 59_970, "0c": 30}


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("0a", 10), ("0b", 1000), ("0c", 1000)], "stream string, size bigint")
    found = {r["stream"]: r["target"] for r in source_mix.source_targets(sizes).collect()}
    assert found["0a"] == 30 and math.isclose(found["0b"], 2 * found["0c"]) and math.isclose(sum(found.values()), 2010)


def test_decontamination_sees_other_numbers_and_names(spark, docs, nothing):
    item = "If Anna buys 12 apples for 3 euros each and sells them to Peter, how much does Anna earn in 5 days?"
    changed = "If Maria buys 15 apples for 4 dollars each and sells them to Paul, how much does Maria earn in 9 days?"
    mixed = "If Maria buys 15 apples for 4 dollars each and sells them to Paul, how much does Olga earn in 9 days?"
    other = "Many people like to walk along the river in the evening when the sun is low and the air is warm again."
    texts = [f"Some text before. {item} And after.", changed, mixed, other, None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id bigint, text string")
    found = {r["doc_id"]: r for r in decontamination.benchmark_matches(table, benchmark).collect()}
    assert set(found) == {0, 1} and found[0]["same_values"] and not found[1]["same_values"]
    assert decontamination.drop_contaminated(docs, benchmark).count() == docs.count()
    assert decontamination.benchmark_matches(nothing, benchmark).count() == 0
    assert decontamination.benchmark_matches(docs, benchmark.where("item_id = 0")).count() == 0


def test_decontamination_finds_items_without_a_telling_template(spark):
    items = ["What is 12 times 7 plus 5?", "Anna Bauer, Carl Diaz, Emma Frank, Gus Hill, Ida Jones", "Why?",
             "地球の表面積のおよそ七割は海でおおわれている"]
    texts = [f"He asked: {items[0]} Nobody knew.", "What is 13 times 7 plus 5?", f"Present were {items[1]} and others.",
             "Present were Anna Bauer, Carl Diaz, Emma Moss, Gus Pike, Ida Jones and others.",
             "Why? I cannot say why.", "why", f"{items[3]}。それは本当だ。", "地球は丸い。", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (None, "no id")], "item_id bigint, text string")
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found if r["same_values"]) == [(0, 0), (2, 1), (5, 2)]
    assert len(found) == 3


def test_language_distributions_and_prediction(spark, docs, nothing):
    texts = {"en": ["the cat sat on the mat and looked at the moon " * 30],
             "de": ["der hund schläft unter dem tisch und träumt von der katze " * 30]}
    tree = language.fit_context_tree(texts, min_count=10)
    shares = np.exp2(-tree.bits.astype(float)).reshape(-1, language.SYMBOLS, 2).sum(axis=1)
    assert np.allclose(shares, 1, atol=1e-4)
    rows = [(1, "the moon and the mat"), (2, "unter dem tisch schläft der hund"), (3, None), (4, "12 34!"), (5, "")]
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(
        spark.createDataFrame(rows, "doc_id bigint, text string"), tree).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    assert language.identify_languages(docs, tree).count() == docs.count()
    empty = language.fit_context_tree(language.training_texts(nothing))
    assert {r["lang_pred"] for r in language.identify_languages(docs, empty).collect()} == {"und"}


def test_automaton_equals_edit_distance():
    def near(word, stem):
        edits = {word[:i] + c + word[i + k:] for i in range(len(word) + 1) for k in (0, 1) for c in ("", *"abcd")}
        return any(e.startswith(stem) for e in edits)

    rng = random.Random(6)
    stems = ["abcab", "bbda", "dcba"]
    automaton = toxicity.StemAutomaton(dict.fromkeys(stems, True))
    for _ in range(3000):
        word = "".join(rng.choices("abcd", k=rng.randint(1, 8)))
        expected = 2 if any(word.startswith(s) for s in stems) else int(any(near(word, s) for s in stems))
        assert automaton.match(word) == expected, word


def test_toxicity_on_held_out_texts(spark, docs, nothing):
    rng = random.Random(8)
    words = [a + b for a in ("ta", "ri", "mo", "ke", "su") for b in ("lan", "dor", "vik", "pesh", "nul")]

    def text(toxic):  # "grobnik" and "flazzer" are made up and stand for insults
        body = rng.choices(words, k=60)
        for _ in range(4 * toxic):
            body.insert(rng.randrange(60), rng.choice(["grobnik", "flazzer"]))
        return " ".join(body)

    labels = [int(i % 4 == 0) for i in range(200)]
    model = toxicity.fit_toxicity([text(y) for y in labels], labels)
    rows = [(0, text(0)), (1, text(1)), (2, text(0) + " you grobnyk you flazer"), (3, None), (4, "")]
    found = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(
        spark.createDataFrame(rows, "doc_id bigint, text string"), model).collect()}
    assert found[1] > 0.5 and found[2] > 0.5 and max(found[0], found[3], found[4]) < 0.5
    assert toxicity.drop_toxic(docs, model).count() == docs.count()
    assert toxicity.score_toxicity(nothing, toxicity.fit_toxicity([], [])).count() == 0


def test_rule_ensemble_separates_junk(spark, docs, nothing):
    rng = random.Random(9)
    words = [f"word{i}" for i in range(200)]
    rows = [(i, " ".join(rng.choices(words, k=50)) if i % 3 else " ".join([rng.choice(words) + "#"] * 50), int(i % 3 > 0))
            for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = rule_ensemble.fit_rules(table.select("doc_id", "text"), table.where("doc_id < 200"), trees=5)
    scored = rule_ensemble.score_quality(table, model).where("doc_id >= 200").collect()
    assert model.rules and all((r["score"] > 0.5) == (r["doc_id"] % 3 > 0) for r in scored)
    assert all(0 <= r["score"] <= 1 for r in rule_ensemble.score_quality(docs, model).collect())
    clashing = table.selectExpr("doc_id", "text", "'x' AS label")
    assert rule_ensemble.fit_rules(clashing, table.where("doc_id < 200"), trees=5).rules
    unlabelled = rule_ensemble.fit_rules(table.select("doc_id", "text"), table.where("doc_id < 0"))
    assert rule_ensemble.score_quality(nothing, unlabelled).count() == 0


def test_token_counts_equal_all_segmentations(docs, nothing):
    scores = {"▁": -2.0, "▁a": -2.5, "ab": -1.5, "b": -2.0, "a": -2.2, "ba": -2.9, "▁ab": -4.1}
    vocabulary = token_counts.UnigramVocabulary(scores, 3, -9.0)

    def best(word):
        options = [(0.0, 0)] if not word else []
        for end in range(1, len(word) + 1):
            piece = word[:end]
            own = (scores[piece], -1) if piece in scores else None
            if end == 1:
                raw = len(piece.encode())
                own = max(own or (-math.inf, 0), (-9.0 * raw, -raw))
            if own:
                rest = best(word[end:])
                options.append((own[0] + rest[0], own[1] + rest[1]))
        return max(options)

    rng = random.Random(10)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(200)]
    assert token_counts.count_tokens(words, vocabulary) == [-best("▁" + w)[1] for w in words]
    assert token_counts.document_token_counts(docs, vocabulary).count() == docs.count()
    assert token_counts.document_token_counts(nothing, vocabulary).count() == 0


@pytest.mark.parametrize("order", [1, 2, 3])
def test_backoff_scores_equal_plain_counting(docs, nothing, order):
    texts = [(r["doc_id"], (r["text"] or "").encode().split()) for r in docs.collect()]
    counts = Counter(tuple(w[i:i + k]) for _, w in texts for k in range(1, order + 1) for i in range(len(w) - k + 1))
    total = sum(len(w) for _, w in texts)
    expected = Counter()
    for doc_id, words in texts:
        score = 0.0
        for i in range(len(words)):
            for k in range(min(order, i + 1), 0, -1):
                gram = tuple(words[i + 1 - k:i + 1])
                if k == 1 or counts[gram] >= 2:
                    score += math.log(counts[gram] / (counts[gram[:-1]] if k > 1 else total))
                    score += (order - k) * math.log(0.4)
                    break
        expected[doc_id, len(words), round(score, 3)] += 1
    found = backoff_scores.backoff_scores(docs, order=order, block_bytes=4000).collect()
    assert Counter((r["doc_id"], r["n_words"], round(r["log_score"], 3)) for r in found) == expected
    assert backoff_scores.backoff_scores(nothing).count() == 0


def test_a_text_asks_only_for_ngrams_whose_parts_are_known():
    keys, _ = backoff_scores.ngram_keys(pa.chunked_array([["a b c d", "b c"]]), 3)
    first = backoff_scores._asked(keys, np.zeros(keys.shape, int), 0, 2)
    assert first.tolist() == [[True] * 6, [False, True, True, True, False, True], [False] * 6]
    # The pair "c d" occurs once, so no triple that holds it can occur twice.
    count = np.array([[1, 2, 2, 1, 2, 2], [0, 2, 2, 1, 0, 2], [0] * 6])
    assert backoff_scores._asked(keys, count, 1, 2)[2].tolist() == [False, False, True, False, False, False]


def test_language_model_uses_two_words_of_context(spark, tmp_path):
    texts = ["a b c", "a b c", "x b d", "x b d", "a b d"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r["log_score"] for r in queries.language_model_scores(spark, str(tmp_path)).collect()}
    # After "a b", "c" is known; after "x b", "d" always follows.
    assert math.isclose(found[2], math.log(0.4 ** 2 * 2 / 15) + math.log(0.4 * 2 / 2) + math.log(2 / 2))
