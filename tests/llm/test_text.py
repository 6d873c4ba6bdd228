"""Operators on texts against brute force and exact round trips. All texts are made up for the tests."""

import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from msglake.llm import decontaminate, langid, licences, linededup, ngramjoin, packing, prefixjoin, tokenfile, tokens
from msglake.llm.tokens import default_tokenizer
from msglake.llm.words import distinct_by_row, word_hashes, words

# Empty, null, blank and very long texts, copies, near copies, and tokenizer edge cases.
RND = random.Random(5)
WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(RND.choices(WORDS, k=6000))
BASE = RND.choices(WORDS, k=60)
TEXTS = [None, "", " \n\n", "one", "ONE", "a b", "don't  stop\n\n now.\u00a0x <|endoftext|>", "a  <|endoftext|>  b, c\nd", "<|endoftext|>" * 3, LONG, " ".join(BASE), " ".join(BASE[:-1]),
         " ".join(BASE[1:]), " ".join(BASE).upper(), "\n".join([" ".join(BASE[:20]), "other words here", " ".join(BASE[:19])])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(3)


@pytest.fixture(scope="module")
def encoded():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in TEXTS]


@pytest.fixture(scope="module")
def vocabulary():
    with open(default_tokenizer(), encoding="utf-8") as f:
        return f.read()


def test_token_files_round_trip(spark, docs, encoded, vocabulary):
    got = sorted(tuple(r) for r in tokenfile.round_trip(spark, docs, vocabulary).collect())
    starts = np.cumsum([0, *map(len, encoded)])
    assert got == [(i, starts[i], len(e), zlib.crc32(e.tobytes())) for i, e in enumerate(encoded)]
    assert tokenfile.round_trip(spark, docs.limit(0), vocabulary).count() == 0


def test_pieces_encoded_together_have_the_ids_of_whole_texts(vocabulary):
    from tokenizers import Tokenizer
    rnd = random.Random(2)
    signs = [*"ab .,'\n\t1é漢\u00a0\u3000", "  ", " the", "\r\n", "<|endoftext|>"]
    texts = ["".join(rnd.choices(signs, k=rnd.randrange(30))) for _ in range(3000)]
    whole = Tokenizer.from_str(vocabulary)
    tokens._load.cache_clear()
    for part in (texts[:1000], texts[1000:]):
        got = tokens.encode(pa.array(part), vocabulary, 0, remembered=2000)
        want = [[*whole.encode(t, add_special_tokens=False).ids, 0] for t in part]
        assert [got.ids[a:b].tolist() for a, b in zip(got.starts, got.starts[1:])] == want
    # What the first texts left free is filled by later ones.
    assert len(tokens._load(vocabulary)[1]) == 2000


def test_packing_keeps_every_token_and_leaves_no_gap(spark, docs, encoded, vocabulary):
    rows = packing.pack_documents(spark, docs, vocabulary).collect()
    for i, ids in enumerate(encoded):
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert [p for p, *_ in own] == list(range(-(-len(ids) // 2048))) and sum(n for _, _, n, _ in own) == len(ids)
        assert all(zlib.crc32(ids[s:s + n].tobytes()) == crc for _, s, n, crc in own)
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        end = 0
        for r in own:
            assert r.offset == end
            end += r.length
        assert end <= 2048
    assert len({r.sequence_id for r in rows}) <= -(-sum(map(len, encoded)) // 2048) + 1


def _words(text):
    """Words end at a space or a control from tab to carriage return, not at other white space."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def _sets(text, width):
    words = _words(text)
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_similar_groups_equal_brute_force(spark, docs):
    sets = [_sets(t, 3) for t in TEXTS]
    root = list(range(len(sets)))
    for _ in root:
        for a, b in itertools.combinations(range(len(sets)), 2):
            if sets[a] and sets[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = sorted(tuple(r) for r in ngramjoin.similar_groups(spark, docs, width=3).collect())
    assert got == [(i, len(s), root[i]) for i, s in enumerate(sets)]


def test_repeated_lines_equal_brute_force(spark, docs):
    lines = [(i, k, frozenset(_words(line))) for i, t in enumerate(TEXTS) for k, line in enumerate((t or "").split("\n"))]
    gone = {(i, k) for n, (i, k, s) in enumerate(lines) if s and any(5 * len(s & o) >= 4 * len(s | o) for *_, o in lines[:n])}
    assert {tuple(r) for r in linededup.repeated_lines(spark, docs).collect()} == gone
    kept = {r.doc_id: r.text for r in linededup.without_repeated_lines(spark, docs).collect()}
    assert kept == {i: None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in gone)
                    for i, t in enumerate(TEXTS)}


def test_repeated_lines_among_many_variants_equal_lines_and_repeated_rows(spark):
    rnd = random.Random(11)
    bases = [rnd.sample(WORDS, k) for k in (9, 30, 30, 150)]
    texts = []
    for _ in range(150):
        lines = ["the"] * rnd.randrange(3)  # a very common line, of a very common word
        for base in rnd.choices(bases, k=2):
            changed = dict(zip(rnd.sample(base, len(base) // 7), WORDS))
            lines.append(" ".join(["the", *(changed.get(w, w) for w in base)]))
        texts.append("\n".join(lines + [" ".join(bases[1])] * (rnd.random() < 0.5)))
    lines = [(i, k, frozenset(_words(line))) for i, t in enumerate(texts) for k, line in enumerate(t.split("\n"))]
    gone = {(i, k) for n, (i, k, s) in enumerate(lines) if s and any(5 * len(s & o) >= 4 * len(s | o) for *_, o in lines[:n])}
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    assert {tuple(r) for r in linededup.repeated_lines(spark, docs.repartition(3)).collect()} == gone
    kept = linededup.without_repeated_lines(spark, docs.withColumns({"_gone": F.lit(1), "lines_removed": F.lit("x")})).where("doc_id = 0").collect()
    own = texts[0].split("\n")
    assert [(r.text, r._gone) for r in kept] == [("\n".join(x for k, x in enumerate(own) if (0, k) not in gone), 1)] * 2
    assert linededup.repeated_lines(spark, docs.limit(0)).count() == 0


def test_long_lines_that_only_share_words_are_no_candidates(spark):
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(1000)]
    docs = spark.createDataFrame([(i, " ".join(rnd.sample(words, 150))) for i in range(120)], "doc_id long, text string")
    rows = linededup._prefix_rows(docs, prefixjoin.token_rarity(docs, linededup._tokens), 4, 5)
    assert rows.where("pos >= 0").groupBy("token").count().where("count > 5").count() > 0
    assert linededup._partners(rows, 4, 5).count() == 0


def test_words_that_occur_once_join_no_lines(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k"), (2, "l m n o p q r s t u v")], "doc_id long, text string")
    docs = docs.withColumn("slot", prefixjoin.id_slot())
    rows = linededup._prefix_rows(docs, prefixjoin.token_rarity(docs, linededup._tokens), 4, 5)
    assert sorted((r.doc_id, r.pos) for r in rows.collect()) == [(1, -1), (2, -1)]


def test_distinct_values_of_rows_that_differ_in_their_lowest_bits():
    values = np.array([7, 6, 7, 1 << 63, 6, 5, 5, 9], np.uint64)
    found, starts = distinct_by_row(values, np.array([0, 0, 5, 5, 7, 8]))
    assert found.tolist() == [6, 7, 1 << 63, 5, 9] and starts.tolist() == [0, 0, 3, 3, 4, 5]


def test_a_reworded_question_is_found_and_a_chance_match_is_not(spark):
    def ask(one, two, n):
        return f"When {one} buys {n} apples at 2 dollars each, {two} pays how many dollars in total for them?"
    texts = [ask("Ann", "Ann", 7), "so " + ask("Bob", "Bob", 5), ask("Tom", "Bob", 7), None, ""]
    found = decontaminate.leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                spark.createDataFrame([(9, ask("Bob", "Bob", 5)), (None, "x"), (3, None)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in found.collect()) == [(0, 9, True), (1, 9, False)]


def test_short_questions_and_those_without_spaces_are_found(spark):
    short, unspaced = "Which planet has the most moons?", "小明有7个苹果，他又买了5个苹果，请问他现在一共有多少个苹果？"
    texts = [f"He asked: {short} Nobody knew.", f"题目如下：{unspaced}答案是十二。", unspaced.replace("7", "9"),
             "Which planet has the most rings?", "小明喜欢在公园里和朋友一起踢足球。", "Why not?"]
    found = decontaminate.leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                spark.createDataFrame([(1, short), (2, unspaced), (3, "Why not?")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in found.collect()) == [(0, 1, False), (1, 2, False), (2, 2, True)]


def test_texts_without_letters_go_and_the_others_are_not_shuffled(spark, capsys):
    docs = spark.createDataFrame([(1, "some words", "en"), (2, "12 + 3", "en"), (3, None, "en"), (4, "des mots", "fr")],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]
    kept.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_copy_of_which_only_blank_lines_are_left_goes(spark):
    text = "one line of words that is long enough to count\n\n\t\n\nand a second line that is long enough to count"
    docs = spark.createDataFrame([(1, text, len(text)), (2, text, len(text))], "doc_id long, text string, n_chars long")
    assert [r.doc_id for r in corpus_pipeline.unrepeated_lines(spark, docs, "").collect()] == [1]


def _leaks(spark, question, *texts):
    found = decontaminate.leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                spark.createDataFrame([(1, question)], "item_id long, text string"))
    return {r.doc_id: (r.covered, r.reworded) for r in found.collect()}


def test_a_name_that_opens_sentences_can_be_another(spark):
    question = "{0} has 5 apples. {0} buys 7 more apples. {0} eats 3 apples. How many apples does {0} have?"
    lower = question.format("Tom").replace("How", "how")
    found = _leaks(spark, question.format("Tom"), "Text. " + question.format("Ann"), question.format("Tom"), lower)
    assert found == {0: (1.0, True), 1: (1.0, False), 2: (1.0, False)}


def test_a_longer_value_or_another_word_does_not_hide_a_question(spark):
    question = ("when the old train leaves for {} at noon with all of its seats taken and then {} drives {} "
                "through quiet hills how many empty places will be left for people who wait there")
    asked = question.format("Paris", "slowly", "5 km")
    found = _leaks(spark, asked, question.format("New York", "slowly", "5 km"), question.format("Paris", "slowly", "5km"),
                   question.format("Paris", "very slowly", "5 km"), " ".join(asked.split()[:14]))
    assert found == {0: (1.0, True), 1: (1.0, False), 2: (found[2][0], False)} and found[2][0] > 0.6


def test_licence_notices(spark):
    texts = ["Text.\n  released under THE mit license\nmore", "Released under a licence", None, "", "MIT",
             "Licensed under the\nApache License, Version 2.0."]
    found = licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), licences.notices(spark))
    assert sorted((r.doc_id, r.licence, r.score, r.line) for r in found.collect()) == [(0, "MIT", 1.0, 1), (5, "Apache-2.0", 1.0, None)]


def test_licences_in_longer_lines_across_lines_and_in_full(spark):
    full = {k: t for k, t in licences.notices(spark).collect() if len(t) > 900}
    texts = ["The scripts in this folder are released under the MIT License. They are old.",
             "# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except\n# in compliance with the License.",
             *(f"Copyright of someone\n\n{full[k]}\nmore text" for k in ("MIT", "BSD-3-Clause", "GPL-3.0"))]
    found = licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), licences.notices(spark))
    got = sorted((r.doc_id, r.licence, r.score) for r in found.collect())
    assert got == [(i, k, 1.0) for i, k in enumerate(["MIT", "Apache-2.0", "MIT", "BSD-3-Clause", "GPL-3.0"])]


def test_a_notice_counts_for_its_own_version_only(spark):
    notice = "This work is licensed under the GNU General Public License, version {}."
    texts = [notice.format(3), notice.format(2), notice.format(3) + "\n" + notice.format(2)]
    found = licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), licences.notices(spark))
    assert sorted((r.doc_id, r.licence, r.score) for r in found.collect()) == [
        (0, "GPL-3.0", 1.0), (1, "GPL-2.0", 1.0), (2, "GPL-2.0", 1.0), (2, "GPL-3.0", 1.0)]


def test_language_gradients_and_held_out_accuracy(spark):
    w = {k: v.astype(np.float64) for k, v in langid._start(2, 3, np.random.default_rng(0)).items()}
    x, on, _ = langid._cut([b"abc", b"hello"])
    y = np.array([0, 1])
    _, gradient = langid.gradients(x, on, y, w)
    for name, at in {"embed": (ord("l"), 1), "w_state": (1, 2), "w_in_back": (0, 7), "w_out": (4, 1)}.items():
        sides = []
        for step in (1e-3, -2e-3):
            w[name][at] += step
            sides.append(langid.gradients(x, on, y, w)[0])
        w[name][at] += 1e-3
        assert abs((sides[0] - sides[1]) / 2e-3 - gradient[name][at]) < 1e-4
    rnd = random.Random(1)
    kinds = {"aa": "abcde", "zz": "vwxyz"}
    rows = [(i, " ".join("".join(rnd.choices(kinds[k], k=5)) for _ in range(20)), k) for i, k in enumerate(["aa", "zz"] * 30)]
    rows += [(100, None, "aa"), (101, "12 34", "zz"), (102, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = langid.train(docs.where(~langid.held_out()), steps=40, batch=64)
    got = {r.doc_id: r.lang_pred for r in langid.predict(docs, network).collect()}
    assert got == {i: k for i, _, k in rows[:60]} | {100: "und", 101: "und", 102: "und"}


def test_packing_comes_close_to_the_least_number_of_sequences():
    lengths = np.arange(200, 700, 3)
    counts = np.random.default_rng(3).integers(1, 500, len(lengths))
    plan = packing.configurations(lengths, counts, 2048)
    assert (sum(pattern * times for pattern, times in plan.sequences) == counts).all()
    assert all(pattern @ lengths <= 2048 for pattern, _ in plan.sequences)
    assert -(-int(lengths @ counts) // 2048) <= plan.bound <= plan.total <= 1.005 * plan.bound


def test_the_training_sample_reaches_the_end_of_a_text():
    for n in (0, 1, 1000, 1001, 1999, 2000, 54321):
        taken = langid._spread(np.arange(n))
        assert len(taken) <= 1000 and (n == 0 or taken[0] == 0 and n - taken[-1] <= -(-n // 1000))


def test_word_hashes_tell_words_apart_as_their_text_does():
    texts = pa.array(["", None, " a", "A b\t", "  ", "ab ba", "é É B\n\x0bq\x1fz", "x" * 300_000 + " b", " "])
    hashes, starts = word_hashes(texts)
    found = words(texts)
    spelled = [found.vocabulary[c] for c in found.codes]
    assert starts.tolist() == found.starts.tolist()
    assert len(set(zip(hashes.tolist(), spelled))) == len(set(hashes.tolist())) == len(set(spelled))
