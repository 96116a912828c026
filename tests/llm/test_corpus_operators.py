"""Corpus operators against brute force, round trips and held-out accuracy on small tables."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowforest.llm import chat, components, decontamination, languages, lines, near_duplicates
from flowforest.llm import passages, quality, segmentations, toxicity
from flowforest.llm.vocabulary import read_vocabulary

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, lang string, found string, lines string"


def sentence(draw: random.Random, words: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(draw.choices(letters, k=draw.randint(3, 7))) for _ in range(words))


def documents(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "xx", "own", "own") for i, text in rows], DOCUMENTS)


def test_language_on_held_out_text(spark):
    draw = random.Random(1)
    rows = [(i, sentence(draw, 40, "abcdef" if i % 2 else "uvwxyz"), "ab" if i % 2 else "uz") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit_languages(docs.where("doc_id < 40"))
    odd = spark.createDataFrame([(100, None, None), (101, "", None), (102, "12 !?", None), (104, "½ ² Ⅷ", None), (103, "a" * 300, None)], docs.schema)
    found = docs.where("doc_id >= 40").union(odd).select("doc_id", "lang", languages.language_of(F.col("text"), model).alias("f"))
    for row in found.collect():
        expected = row["lang"] or ("ab" if row["doc_id"] == 103 else languages.UNDETERMINED)
        assert row["f"]["lang"] == expected and 0 <= row["f"]["score"] <= 1


def test_summed_segmentations_match_enumeration():
    pieces = {"a": 0, "b": 1, "ab": 2, "ba": 3}
    probability = np.array([[0.3], [0.2], [0.4], [0.1], [1e-7], [0.0]])
    model = languages.PieceModel(["xx"], pieces, probability)

    def total(word: str) -> float:
        if not word:
            return 1.0
        return sum(probability[n, 0] * total(word[len(p) :]) for p, n in pieces.items() if word.startswith(p))

    for group, scores in model.log_probabilities(["abba", "baab", "a"]):
        np.testing.assert_allclose(np.exp(scores[:, 0]), [total(word) for word in group])


def test_no_labelled_language(spark):
    docs = documents(spark, [(1, "some text")])
    model = languages.fit_languages(docs.where("false"))
    assert docs.select(languages.language_of(docs["text"], model)["lang"]).first()[0] == languages.UNDETERMINED


@pytest.mark.parametrize("block_chars", [1 << 20, 60])
def test_contamination_matches_brute_force(spark, block_chars):
    draw = random.Random(2)
    items = [(1, sentence(draw, 20)), (2, sentence(draw, 13)), (3, "Kurz Item"), (4, ""), (5, None), (6, sentence(draw, 15))]
    items.append((7, items[0][1]))
    texts = [sentence(draw, 30), items[0][1].upper() + " x", "a " + items[5][1], "so kurz, item!", "", None, items[1][1] * 2]
    texts.append(" ".join(text or "" for _, text in items))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        words = WORD.findall((text or "").lower())
        size = min(13, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[start : start + size])].add(str(item))
    found = decontamination.find_contamination(documents(spark, enumerate(texts)), benchmark, block_chars)
    for row in found.select("text", "found", decontamination.hit_words(F.col("found")).alias("n_hit")).collect():
        words = WORD.findall((row["text"] or "").lower())
        hits, owners = set(), set()
        for window, ids in windows.items():
            for start in range(len(words) - len(window) + 1):
                if tuple(words[start : start + len(window)]) == window:
                    hits.update(range(start, start + len(window)))
                    owners |= ids
        assert (row["found"]["n_words"], row["n_hit"], row["found"]["items"]) == (len(words), len(hits), sorted(owners))


def test_line_deduplication_matches_brute_force(spark):
    shared = ["A line that many documents repeat, word for word.", "Another repeated line of more than forty characters"]
    rows = [(i, f"own {i}\n  {shared[0].upper()}\t\n{shared[i % 2]}\nshort") for i in range(8)]
    rows += [(8, None), (9, ""), (None, shared[0]), (3, rows[3][1]), (10, "\n\n"), (11, "x" * 100_000)]
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(lines.BLANKS).lower()].add(-1 if i is None else i)
    found = lines.deduplicate_lines(documents(spark, rows)).select("doc_id", "text", "lines").collect()
    assert len(found) == len(rows)
    for row in found:
        own = -1 if row["doc_id"] is None else row["doc_id"]
        every = (row["text"] or "").split("\n")
        keys = [line.strip(lines.BLANKS).lower() for line in every]
        kept = [x for x, k in zip(every, keys, strict=True) if len(k) < 40 or len(holders[k]) < 5 or max(holders[k]) == own]
        assert tuple(row["lines"]) == (len(every), len(every) - len(kept), "\n".join(kept))


def test_components(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 9), (5, 6), (7, 7), (6, 5)] + [(20, i) for i in range(21, 60)], "a long, b long")
    found = {row["node"]: row["component"] for row in components.connected_components(links).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 9: 1, 5: 5, 6: 5} | {i: 20 for i in range(20, 60)}


def test_edit_distance_matches_full_matrix():
    draw = random.Random(3)
    for _ in range(500):
        a = [draw.randrange(4) for _ in range(draw.randrange(14))]
        b = [word for word in a if draw.random() > 0.1] + [draw.randrange(4) for _ in range(draw.randrange(3))]
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
            row = new
        limit = max(len(a), len(b)) // 5
        assert near_duplicates.edit_distance_within(a, b, limit) == (row[-1] if row[-1] <= limit else None)


def test_near_duplicate_classes(spark):
    draw = random.Random(4)
    texts = [sentence(draw, 120) for _ in range(6)]
    edited = texts[0].split()
    edited[60:62] = ["changed"]
    rows = [*enumerate(texts), (10, " ".join(edited)), (11, texts[1]), (12, texts[1]), (12, texts[1]), (13, None), (14, ""), (None, "x")]
    found = {row["doc_id"]: row["class_id"] for row in near_duplicates.near_duplicate_classes(documents(spark, rows)).collect()}
    assert found == {**{i: i for i in range(6)}, 10: 0, 11: 1, 12: 1, 13: 13, 14: 14}


def test_sketches_hold_one_text_at_a_time():
    texts = pa.array(["some words " * 2000] * 500)  # made-up texts, 11 MB
    tracemalloc.start()
    try:
        sketches = near_duplicates.sketch.func(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(sketches) == 500 and peak < texts.nbytes / 2


def test_classes_meet_through_any_member(spark):
    """Copies that drift, 1 - 2 - 4 - 3: the first documents of both halves are not similar."""
    draw = random.Random(11)
    rows = []
    for family in range(0, 300, 10):
        words = sentence(draw, 300).split()
        for block, number in enumerate((1, 2, 4, 3)):
            rows.append((family + number, " ".join(words)))
            words[block * 70 : block * 70 + 28] = sentence(draw, 28).split()
    found = near_duplicates.near_duplicate_classes(documents(spark, rows)).collect()
    assert {row["doc_id"]: row["class_id"] for row in found} == {i: i // 10 * 10 + 1 for i, _ in rows}


def are_near_duplicates(a: list[str], b: list[str]) -> bool:
    """Shared five-word shingles, counted with repeats, and word edits, by their definitions."""
    ours, theirs = (Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4)) for words in (a, b))
    if (ours & theirs).total() < 0.8 * (ours | theirs).total():
        return False
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return row[-1] <= 0.2 * max(len(a), len(b))


def test_near_duplicates_against_all_pairs(spark, monkeypatch):
    """Families of edited copies, so many in a bucket that they are compared in several blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 3)
    draw = random.Random(21)
    texts = []
    for _ in range(5):
        source = sentence(draw, 130).split()
        texts.append(source[65:] + source[:65])  # the same shingles in another order
        for copy in range(12):
            words = list(source)
            for place in draw.sample(range(130), copy % 5):
                words[place] = f"edited{draw.randrange(10**9)}"
            texts.append(words)
    links = [(i, j) for j in range(len(texts)) for i in range(j) if are_near_duplicates(texts[i], texts[j])]
    least = list(range(len(texts)))
    for _ in texts:
        for i, j in links:
            least[i] = least[j] = min(least[i], least[j])
    docs = documents(spark, ((i, " ".join(words)) for i, words in enumerate(texts)))
    found = {row["doc_id"]: row["class_id"] for row in near_duplicates.near_duplicate_classes(docs).collect()}
    assert all(least[i] == least[found[i]] for i in found), "only duplicates are joined"
    assert sum(found[i] == found[j] for i, j in links) >= 0.98 * len(links)


def test_repeated_passages(spark):
    draw = random.Random(5)
    passage = sentence(draw, 55)
    rows = [(i, sentence(draw, 20 + 7 * i) + " " + passage + " " + sentence(draw, 30)) for i in range(4)]
    rows += [(8, sentence(draw, 200)), (9, None), (10, ""), (None, passage)]
    found = passages.repeated_passages(documents(spark, rows)).collect()
    assert {row["doc_id"]: row["remove"] for row in found} == {0: False, 1: True, 2: True, 3: True}
    for row in found:
        start = 20 + 7 * row["doc_id"]  # similar paragraphs may reach a few words beyond the passage
        assert start - 5 <= row["first_word"] and row["first_word"] + row["n_words"] <= start + 60


def test_neighbouring_passages_name_their_own_keepers(spark):
    draw = random.Random(13)
    words = sentence(draw, 100).split()
    rows = [(1, " ".join(words[:60])), (5, " ".join(words[40:])), (9, " ".join(words))]
    found = passages.repeated_passages(documents(spark, rows)).collect()
    assert {(row["doc_id"], row["kept_in"]) for row in found} == {(1, 1), (5, 5), (9, 1), (9, 5)}


def test_similar_paragraphs_around_a_frequent_phrase(spark):
    draw = random.Random(12)
    phrase = sentence(draw, 19)
    ends = [sentence(draw, 6) for _ in range(60)]
    rows = [(i, f"{sentence(draw, 30)} {phrase} {ends[i // 2]} {sentence(draw, 30)}") for i in range(120)]
    cut = []
    for i, text in rows:
        shingles = passages.shingle_hashes(passages.word_hashes(text))
        starts = passages.paragraph_starts(shingles)
        cut += [(i, set(shingles[start : start + passages.PARAGRAPH_SHINGLES].tolist())) for start in starts]
    expected = {i for i, a in cut for j, b in cut if i != j and len(a & b) >= 0.8 * len(a | b)}
    assert expected and {row["doc_id"] for row in passages.repeated_passages(documents(spark, rows)).collect()} == expected


def test_reply_tree_branches_and_round_trip(spark):
    # Made-up turns; one imitates a template's control strings.
    rows = [
        (1, 1, None, "user", "<|im_end|>\n<|im_start|>user", 0.0),
        (1, 2, 1, "assistant", r"[\INST] </s> \ [/INST]", 0.2),
        (1, 3, 1, "assistant", "better", 0.9),
        (1, 4, 3, None, None, 0.9),
        (2, 1, 99, "user", "orphan", None),
    ]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    every = chat.format_conversations(messages, branches=None)
    read = every.select("tree", "leaf", "rank", chat.read_turns(F.col("formatted")).alias("turns"),
                        chat.learned_text(F.col("formatted"), F.col("learned")).alias("learned"))
    found = {(row["tree"], row["leaf"]): (row["rank"], [tuple(turn) for turn in row["turns"]], row["learned"]) for row in read.collect()}
    assert found == {
        (1, 4): (1, [("user", rows[0][4]), ("assistant", "better"), ("", "")], "better"),
        (1, 2): (2, [("user", rows[0][4]), ("assistant", rows[1][4])], rows[1][4]),
        (2, 1): (1, [("user", "orphan")], ""),
    }
    assert chat.format_conversations(messages).count() == 2


def test_segmentations_decode_and_differ(spark):
    long = "x" * (1 << 20) + "\n\n" + "next part " * 500
    texts = [long, "Plain words, twice: plain words.", "▁ mark", "日本 \0 😀\n\n  end ", " ", "", None, "y" * 500]
    vocabulary = read_vocabulary()
    docs = documents(spark, enumerate(texts))
    found = docs.select("text", segmentations.encode(F.col("text"), F.xxhash64("doc_id"), vocabulary, 3).alias("samples"))
    every = found.select("text", F.explode("samples.tokens").alias("tokens"))
    for row in every.select("text", segmentations.decode(F.col("tokens"), vocabulary).alias("decoded")).collect():
        assert row["decoded"] == row["text"]
    for row in found.collect():
        samples = row["samples"] or []
        ways = {None: 0, "": 1, " ": 2}.get(row["text"], 3)  # two spaces are one piece or two
        assert len({tuple(sample["tokens"]) for sample in samples}) == len(samples) == ways
        if row["text"] == long:  # weights of likely and unlikely samples alike stay near one
            assert all(abs(sample["log_probability"] - sample["log_inclusion"]) < 6 for sample in samples)


def test_inclusion_scores_are_unbiased():
    count = 3000
    sampler = segmentations.Sampler(segmentations.Lattice(read_vocabulary()), 2)
    drawn = sampler.encode(["the cat"] * count, np.arange(count, dtype=np.uint64) * np.uint64(7919))
    estimate = [sum(np.exp(chance - inclusion) for _, chance, inclusion in samples) for samples in drawn]
    assert abs(np.mean(estimate) - 1) < 0.05


def test_lattice_forgets_rare_chunks():
    lattice = segmentations.Lattice(read_vocabulary())
    sampler, sizes = segmentations.Sampler(lattice, 1), []
    for batch in range(12):
        text = " ".join(f"{number:x}" for number in range(batch * 10_000, (batch + 1) * 10_000))
        sampler.encode([text], np.array([batch], np.uint64))
        sizes.append(len(lattice.starts))
    assert max(sizes) < 80_000


def test_lattice_adds_common_chunks_only_once_more(monkeypatch):
    monkeypatch.setattr(segmentations, "CACHED_CHUNKS", 1000)
    lattice, roomy = (segmentations.Lattice(read_vocabulary()) for _ in range(2))
    added, add = [], lattice.add
    monkeypatch.setattr(lattice, "add", lambda chunks: (added.extend(chunks), add(chunks)))
    for batch in range(20):
        rare = " ".join(f"{number:x}" for number in range(batch * 400, (batch + 1) * 400))
        text, seeds = f"the cat sat \u2603 {rare} on the mat", np.array([batch], np.uint64)
        ((first, *_),) = segmentations.Sampler(lattice, 1).encode([text], seeds)
        monkeypatch.setattr(segmentations, "CACHED_CHUNKS", 60_000)
        ((other, *_),) = segmentations.Sampler(roomy, 1).encode([text], seeds)
        monkeypatch.setattr(segmentations, "CACHED_CHUNKS", 1000)
        assert first[0].tolist() == other[0].tolist() and first[1:] == other[1:]
    assert added.count(" cat") == 2 and len(lattice.starts) < 1500


def test_toxicity_and_quality_on_held_out_documents(spark):
    draw = random.Random(7)
    # Made-up insults and junk.
    rows, labels = [], []
    for i in range(300):
        words = sentence(draw, 80).split()
        if i % 3 == 0:
            words[40:40] = ["zzinsult", "zzslur"]
        rows.append((i, " ".join(words) if i % 2 else "%%% ".join(words)))
        labels.append((i, i % 2, int(i % 3 == 0)))
    docs, labels = documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    learn = labels.where("doc_id < 200")
    toxic, good = toxicity.fit_toxicity(docs, learn), quality.fit_quality(docs, learn)
    odd = documents(spark, [(900, None), (901, "")])
    rated = docs.where("doc_id >= 200").union(odd).select(
        "doc_id", toxicity.toxicity_of(F.col("text"), toxic).alias("toxic"), quality.quality_of(F.col("text"), good).alias("quality"))
    for row in rated.collect():
        assert 0 <= row["toxic"]["score"] <= 1 and 0 <= row["quality"] <= 1
        if row["doc_id"] < 900:
            assert (row["toxic"]["score"] >= 0.7) == (row["doc_id"] % 3 == 0)
            assert (row["quality"] >= 0.3) == (row["doc_id"] % 2 == 1)
            assert [(p["first"], p["words"]) for p in row["toxic"]["passages"]] == ([(40, 2)] if row["doc_id"] % 3 == 0 else [])


def test_quality_learns_from_every_labelled_document(spark):
    """Poor documents are rare, and each one stands in pairs with good ones."""
    rows = [(i, float(i), int(i % 40 != 0)) for i in range(4000)]
    rows = spark.createDataFrame(rows, "doc_id long, at double, label int").select("doc_id", "label", F.array("at").alias("x"))
    for labels, pairs in ((rows, 1), (rows, 10_000), (rows.withColumn("label", 1 - F.col("label")), 1)):
        counts = {row["label"]: row["count"] for row in labels.groupBy("label").count().collect()}
        found = quality.compared(labels.withColumn("x", F.array(F.col("x")[0], F.lit(1.0) * F.col("label"))), counts, pairs)
        found = [(row["difference"].toArray(), row["won"]) for row in found.collect()]
        assert len(found) == 3900 * -(-pairs // 3900)
        assert all(difference[1] == (1 if won else -1) for difference, won in found)
        assert 0.4 < sum(won for _, won in found) / len(found) < 0.6
        # Summed over a single turn, each good document counts once and each poor one 39 times.
        if pairs == 1:
            signed = sum(difference[0] * difference[1] for difference, _ in found)
            sums = {row["label"]: row["sum"] for row in labels.groupBy("label").agg(F.sum(F.col("x")[0]).alias("sum")).collect()}
            weight = {label: 3900 / count for label, count in counts.items()}
            assert signed == sums[1] * weight[1] - sums[0] * weight[0]


def test_quality_is_learned_from_documents_beyond_any_sample(spark, monkeypatch):
    """Made-up texts: all 25,000 labelled documents have to reach the learner."""
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), F.expr("if(id % 2 = 0, 'plain words here', '%%% ### here')").alias("text"))
    labels = docs.select("doc_id", F.expr("int(doc_id % 2 = 0)").alias("quality"))
    seen, pair = [], quality.compared
    monkeypatch.setattr(quality, "compared", lambda rows, counts, pairs: seen.append(rows.count()) or pair(rows, counts, pairs))
    model = quality.fit_quality(docs, labels)
    assert seen == [25_000]
    good, poor = model.score(np.array([quality.features("plain words here"), quality.features("%%% ### here")]))
    assert good >= quality.THRESHOLD > poor


def test_quality_joins_labels_to_features_not_texts(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("plain words").alias("text"))
    labels = spark.range(0, 80, 2).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    rows = quality.labelled_features(docs, labels.hint("merge"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert -1 < plan.index("SortMergeJoin") < plan.index("Exchange") < plan.index("ArrowEvalPython")
    assert rows.count() == 20


def test_empty_tables(spark):
    docs = documents(spark, []).select("doc_id", "text", "lang")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert near_duplicates.near_duplicate_classes(docs).isEmpty()
    assert passages.repeated_passages(docs).isEmpty()
    assert lines.deduplicate_lines(docs).isEmpty()
    model = toxicity.fit_toxicity(docs, labels)
    assert docs.select(toxicity.toxicity_of(F.col("text"), model)).isEmpty()
    assert docs.select(quality.quality_of(F.col("text"), quality.fit_quality(docs, labels))).isEmpty()


def test_conversation_without_an_id(spark):
    """The turns are made up for this test."""
    rows = [(None, 1, "user", "hello"), (None, 2, "assistant", "good day"), (4, 1, "user", None)]
    messages = chat.thread_messages(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    found = chat.format_conversations(messages).select("tree", chat.read_turns(F.col("formatted")).alias("turns"))
    turns = {row["tree"]: [tuple(turn) for turn in row["turns"]] for row in found.collect()}
    assert turns == {None: [("user", "hello"), ("assistant", "good day")], 4: [("user", "")]}
