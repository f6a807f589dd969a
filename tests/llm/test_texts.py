"""Operators on whole texts, compared with plain versions on small invented documents."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from arealens.llm import parts, privacy, quality, simhash, spans, storage, suffixtree

SCHEMA = "doc_id long, text string, source string, row int, doc string"


def prose(seed: int, words: int, vocabulary: int = 5000) -> str:
    """Invented sentences of four to twelve words."""
    rng, out = random.Random(seed), []
    while words > 0:
        n = min(words, rng.randint(4, 12))
        out.append(" ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n)).capitalize() + ".")
        words -= n
    return " ".join(out)


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, a very long one, repeated rows, missing ids and columns with clashing names."""
    plain = prose(1, 80)
    rows = [(1, plain, "a", 0, "x"), (1, plain, "a", 0, "x"), (2, plain, None, 0, "x"), (3, None, "a", 0, None), (4, "", "a", 0, "x"),
            (None, plain, "b", 0, "x"), (5, prose(2, 30_000), "b", 0, "x"), (6, " \n\t ", None, None, "x")]
    return spark.createDataFrame(rows, SCHEMA)


def repeat_words(words: list[str]) -> int:
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)})


def test_quality_measures_equal_plain_counts(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("ab#") * rng.randint(1, 2) for _ in range(rng.randint(0, 40))) for _ in range(60)]
    texts += ["a b c d e f g h a b c d e f g h i", "x\n\nx\n x\n|\n|", " é ß\x0b\x1cü ", "w " * 9]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in quality.measured(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"])
        lines = [x for x in row["text"].split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert [row[m] for m in quality.MEASURES] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", row["text"])), len(lines) - len(set(lines)), repeat_words(words)]


def test_host_verdicts_follow_the_shrunk_rate(spark):
    noisy = lambda i: prose(i, 40).replace(" ", " # ")
    rows = [(i, noisy(i) if i % 2 else prose(i, 40), "bad", 0, "") for i in range(60)]
    rows += [(100 + i, noisy(i) if i == 0 else prose(i, 40), "good", 0, "") for i in range(200)]
    got = {r["doc_id"]: r["kept"] for r in quality.judged(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i] == (i % 2 == 0) for i in range(60))  # clean documents of the bad host stay
    assert all(got[100 + i] for i in range(200))  # one odd document of a good host stays


def test_good_documents_keep_rows_and_columns(odd):
    kept = quality.good_documents(odd)
    assert kept.columns == odd.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "1", "2", "5", "None"]
    assert quality.good_documents(odd.limit(0)).count() == 0


def test_fingerprint_follows_its_definition():
    import xxhash

    for text in ("", "One", "one TWO three four two three four", "É a b", prose(3, 300)):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
        assert simhash.fingerprint(text) % 2 ** 64 == want


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_covering_masks_miss_no_pair(radius):
    from itertools import combinations

    family = simhash.masks(radius)
    for bits in combinations(range(0, 64, 1 if radius < 3 else 3), radius):
        difference = sum(1 << b for b in bits)
        assert any(difference & m == 0 for m in family)


def test_groups_equal_brute_force(spark):
    rng = random.Random(7)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(300):  # chains and clusters of near fingerprints
        prints.append(rng.choice(prints) ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3))) % 2 ** 64)
    ids = list(range(len(prints)))
    rng.shuffle(ids)
    root = dict(zip(ids, ids))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2:
                x, y = find(ids[i]), find(ids[j])
                root[max(x, y)] = min(x, y)
    signed = lambda x: x - 2 ** 64 if x >> 63 else x
    rows = spark.createDataFrame([(i, d, signed(p)) for i, (d, p) in enumerate(zip(ids, prints))], "row long, doc_id long, fp long")
    got = simhash.grouped(rows).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {d: find(d) for d in ids}
    assert sorted(r["doc_id"] for r in got if r["first"]) == sorted({find(d) for d in ids})


def test_one_document_of_each_group_stays(odd):
    kept = simhash.without_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 5]
    assert simhash.without_near_duplicates(odd.limit(0)).count() == 0


def test_sentences_rebuild_the_text():
    text = 'One two. "Three?" four\n\n five!  six 3.5 seven'
    found = spans.sentences(text)
    assert [w for _, _, w in found] == [["one", "two."], ['"three?"'], ["four"], ["five!"], ["six", "3.5", "seven"]]
    assert "".join(text[a:b] for a, b, _ in found) == text


def test_repeated_passages_stay_once(spark):
    passage, long_sentence = prose(50, 60), " ".join(f"v{i}" for i in range(55)) + "."
    own = [prose(100 + i, 60) for i in range(12)]
    texts = [f"{own[i]}\n{passage if i < 6 else long_sentence}\n{prose(200 + i, 30)}" for i in range(12)]
    texts += [f"{passage} {own[0][:40]}. {passage}", "Short. Words. Here.", "Short. Words. Here."]
    docs = spark.createDataFrame([(i, t, "s", 0, "") for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r["text"] for r in spans.without_repeats(docs).collect()}
    sentences = passage.split(". ")
    assert [i for i, t in got.items() if any(s in t for s in sentences)] == [0]
    assert [i for i, t in got.items() if long_sentence in t] == [6]
    assert all(own[i] in got[i] and prose(200 + i, 30) in got[i] for i in range(12))
    assert got[13] == got[14] == texts[13]


def test_two_whole_sentences_of_a_passage_cut_off_inside_others_are_found(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passage = f"{words('a', 15)}. {words('b', 12)}. {words('c', 12)}. {words('d', 15)}"
    own = [f"{words(f'x{i}', 9)} {passage} {words(f'y{i}', 9)}." for i in range(2)]
    short = "Two short sentences. They stay everywhere."
    docs = spark.createDataFrame([*enumerate(own), (2, short), (3, short)], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in spans.without_repeats(docs).collect()}
    assert got[0] == own[0] and got[2] == got[3] == short
    assert got[1] == own[1].replace(f"{words('b', 12)}. {words('c', 12)}. ", "")


def test_cuts_leave_odd_rows_whole(odd):
    got = sorted(spans.without_repeats(odd).select("doc_id", "text", "row").collect(), key=str)
    assert len(got) == odd.count()
    texts = {r["doc_id"]: r["text"] for r in got}
    assert texts[1] == prose(1, 80) and texts[2] == "" and texts[3] is None and texts[None] == ""
    assert texts[5] == prose(2, 30_000)
    assert spans.without_repeats(odd.limit(0)).count() == 0


#: Made-up addresses and numbers; the card numbers only pass the check digit.
PERSONAL = ["mail x.y+z@a-b.example.org, or a@b@c.de_q@r.st", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255",
            "4111 1111 1111 1111 and 4111-1111-1111-1112 4111111111111111", "+49 (0)30 1234-567. +1 2 +12345678901234567",
            "@@a@b.c..d", "ü 😀 a@b.cd", "", "5 5 5 5 5 5 5 5 5 5 5 5 5 5 5 5"]


def test_entities_equal_the_plain_patterns():
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) < 256 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and privacy.luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)]
    rng = random.Random(3)
    for text in PERSONAL + ["".join(rng.choice("a1.1@-+ 2_") for _ in range(rng.randint(1, 60))) for _ in range(3000)]:
        want = [(k, *m.span()) for k, (p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m.group())]
        assert privacy.entities(text) == want, text


def test_words_that_reveal_an_entity_are_hidden(spark):
    rng = random.Random(1)
    filler = lambda: " ".join(f"w{rng.randrange(60)}" for _ in range(30))
    rows = [(i, f"{filler()} Ostrava {filler()[:9]} o@example.org {filler()}") for i in range(8)]  # a made-up address
    rows += [(100 + i, filler()) for i in range(300)]
    rows += [(500 + i, "seldom words beside p@example.org here") for i in range(9)]  # copies prove nothing
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in privacy.sanitised(docs).collect()}
    assert all("example.org" not in t for t in got.values())
    assert all("Ostrava" not in got[i] and "<EMAIL>" in got[i] for i in range(8))
    assert all(got[i] == t for i, t in rows[8:308])
    assert got[500] == "seldom words beside <EMAIL> here"


def test_revealing_words_are_hidden_in_the_whole_text(spark):
    # Made-up names and addresses: the name stands lines away from the address, and twice.
    rows = [(i, f"Ostrava wrote:\n{prose(i, 60)}\n\nOstrava\n\no@example.org") for i in range(8)]
    rows += [(100 + i, prose(100 + i, 60)) for i in range(300)]
    got = {r["doc_id"]: r["text"] for r in privacy.sanitised(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("Ostrava" not in got[i] and "<EMAIL>" in got[i] for i in range(8))
    assert all(got[i] == t for i, t in rows[8:])


def test_copies_neither_hide_nor_prove_a_revealing_word(spark):
    # Made-up names and addresses. Three texts are copied 100 times each; one contact line stands in eight different texts.
    rows = [(i, f"{prose(i % 3, 30)} Ostrava o@example.org") for i in range(300)]
    rows += [(300 + i, f"{prose(300 + i, 30)}\nwrite to Zagreb at z@example.org today") for i in range(8)]
    rows += [(1000 + i, prose(1000 + i, 30)) for i in range(300)]
    got = {r["doc_id"]: r["text"] for r in privacy.sanitised(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any("Ostrava" in t or "Zagreb" in t for t in got.values())
    assert all(got[i] == t for i, t in rows[308:])


def test_spans_are_listed_in_order(spark, odd):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    for row in privacy.examined(docs).select("doc_id", privacy.listed(F.col("spans")).alias("s")).collect():
        assert row["s"] == ",".join(f"{privacy.KINDS[k]}:{a}:{b}" for k, a, b in privacy.entities(PERSONAL[row["doc_id"]]))
    assert privacy.sanitised(odd).exceptAll(odd).count() == 0
    assert privacy.sanitised(odd.limit(0)).count() == 0


def test_scores_sum_to_one_and_beat_single_words(spark):
    import math
    from collections import Counter

    rng, follows = random.Random(2), {}
    def text():
        word, out = "w0", []
        for _ in range(200):
            word = rng.choice(follows.setdefault(word, [f"w{rng.randrange(80)}" for _ in range(4)]))
            out.append(word)
        return " ".join(out)
    rows = [(i, text(), i % 7 == 2) for i in range(70)] + [(70, None, True), (71, "", True), (72, "never seen", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, test boolean")
    got = {r["doc_id"]: r for r in suffixtree.scored(docs, F.col("test")).collect()}
    counts = Counter(w for _, t, test in rows if not test for w in t.split() + ["\n"])
    mass = sum(counts.values()) + len(counts) + 1
    for i, t, _ in rows:
        tokens = (t or "").split() + ["\n"]
        assert got[i]["n_tokens"] == len(tokens) and got[i]["n_known"] == sum(w in counts for w in tokens)
        assert got[i]["train_tokens"] == sum(counts.values())
        assert math.isclose(got[i]["base_score"], sum(math.log10((counts[w] + 1) / mass) for w in tokens), rel_tol=1e-9)
    held_out = [got[i] for i, _, test in rows if test and i < 70]
    assert sum(r["score"] for r in held_out) > 0.6 * sum(r["base_score"] for r in held_out)


def test_every_state_is_a_distribution(spark):
    docs = spark.createDataFrame([(" ".join(random.Random(i).choice("abcab") for _ in range(90)),) for i in range(20)], "text string")
    vocabulary = suffixtree.counted_words(docs)
    rows = suffixtree.trained(docs, vocabulary).groupBy("gram").agg(*(F.sum(c).alias(c) for c in ("base", "change", "factor")))
    tree = {r["gram"] % 2**64: r for r in rows.collect()}
    words = [r["word"] % 2**64 for r in vocabulary.collect()]
    mass = np.log(suffixtree.root_mass(vocabulary))

    def adds(path: tuple, depth: int, *columns: str) -> float:
        row = tree.get(int(suffixtree.grams_of(np.array(path, np.uint64), depth)[-1]))
        return sum(row[c] for c in columns) if row else 0

    for state in [(), *((a,) for a in words), *((a, b) for a in words for b in words)]:
        factors = sum(adds(state, depth, "factor") for depth in range(len(state)))
        everything = [*words, 1]  # one word that was never seen
        logs = [factors - mass + sum(adds((*state, word), depth, "base", "change") for depth in range(len(state) + 1)) for word in everything]
        assert abs(np.exp(logs).sum() - 1) < 1e-9


def test_rare_words_get_exact_counts_from_the_join(spark, monkeypatch):
    docs = spark.createDataFrame([(i, prose(i, 60, 90), False) for i in range(20)], "doc_id long, text string, test boolean")
    want = suffixtree.scored(docs, F.col("test")).orderBy("doc_id").collect()
    monkeypatch.setattr(suffixtree, "KNOWN", 10)
    got = suffixtree.scored(docs, F.col("test")).orderBy("doc_id").collect()
    for a, b in zip(want, got):
        assert a["n_known"] == b["n_known"] == a["n_tokens"]
        assert b["base_score"] == pytest.approx(a["base_score"], rel=1e-9)
        assert b["score"] == pytest.approx(a["score"], rel=1e-9)


def test_contexts_count_however_large_the_corpus_is(spark):
    # "left" comes before "right" 30 times among 300,000 other words, and "right" is seldom elsewhere.
    rows = [(i, prose(i, 10_000, 500), False) for i in range(30)] + [(100 + i, "so left right", False) for i in range(30)]
    rows += [(200 + i, f"right w{i}", False) for i in range(30)] + [(300, "so left right", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, test boolean")
    row = suffixtree.scored(docs, F.col("test")).where("doc_id = 300").first()
    assert row["score"] > row["base_score"] + 8


def test_words_of_all_texts_get_hashes_of_their_own():
    texts = ["a b  A ab ba", None, "", " x\n\ty \u00e9 ", "\x0bq\x0c", "\x1cz\x85 a", prose(1, 500)]
    words, place, lengths = suffixtree.words_of(texts)
    tokens = [w for t in texts for w in [*(t or "").encode().lower().split(), None]]
    hashes = dict(zip(tokens, words.tolist()))
    assert [hashes[t] for t in tokens] == words.tolist() and len(set(hashes.values())) == len(hashes)
    assert lengths.tolist() == [len((t or "").encode().split()) + 1 for t in texts]
    assert place.tolist() == [i for n in lengths for i in range(n)]


def test_packed_numbers_come_back_and_are_short():
    rng = np.random.default_rng(3)
    few = rng.integers(0, 2**64, 500, np.uint64)[rng.integers(0, 500, 20_000)]
    for values in (few, rng.integers(0, 2**64, 1000, np.uint64), np.full(3, 2**64 - 1, np.uint64), np.zeros(0, np.uint64)):
        assert (parts.unpacked(parts.packed(values)) == values).all()
    assert len(parts.packed(few)) < 2 * len(few)
    batch = parts.in_parts(parts.part_of(few, 4), few, np.arange(len(few), dtype=np.uint64))
    values, places = parts.whole(pa.Table.from_batches([batch]))
    assert batch.num_rows == 16 and sorted(places.tolist()) == list(range(len(few))) and (few[places] == values).all()


def test_finished_queries_leave_no_shuffle_files(spark, tmp_path):
    blocks = spark._jsc.sc().env().blockManager().diskBlockManager()
    shuffles = lambda: str(blocks.getAllFiles().mkString(" ")).count("shuffle_")
    before = shuffles()
    with storage.shuffles_removed(spark):
        spark.range(1000).repartition(4, "id").write.parquet(str(tmp_path / "rows"))
    deadline = time.monotonic() + 20
    while shuffles() > before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert shuffles() <= before and spark.read.parquet(str(tmp_path / "rows")).count() == 1000


def test_slot_table_keeps_the_last_of_each_slot(monkeypatch):
    monkeypatch.setattr(suffixtree, "SLOTS", 4)
    grams = np.random.default_rng(5).integers(1, 2**64, 40, np.uint64)
    table, values = suffixtree.slot_table(grams, np.arange(40.0))
    last = {int(g) >> 60: (int(g), float(i)) for i, g in enumerate(grams)}
    assert {s: (int(table[s]), values[s]) for s in range(16) if table[s]} == last
    empty, none = suffixtree.slot_table(grams[:0], np.zeros(0))
    assert not empty.any() and not none.any() and (suffixtree.slots(grams, len(empty)) < len(empty)).all()


def test_passing_table_is_removed_with_its_folder(spark):
    with storage.passing(spark.range(5).toDF("x"), "five") as table:
        folder = table.inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0]
        assert table.count() == 5 and os.path.isdir(folder)
    assert not os.path.exists(folder)
