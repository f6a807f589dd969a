"""Tokens, packing, segments, pieces, shards and neighbours on small invented rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arealens.llm import nearest, packing, piecemodel, sharding, tokenfile, tokens
from arealens.llm.storage import stored

TEXTS = ["", None, "a  b \n c\n\nd\t\te  ", "\x1c a\x1cb", "  ", "x\xa0 y", " '", "'s it's  ok", "\r\n\r\nq", "a　　b", "nul\0 nul", "é ü 中文 😀",
         "<|endoftext|> begins", "a <|endoftext|> b  <|endoftext|>c<|endoftext|><|endoftext|>, \n <|endoftext|>", "word " * 3000, "z" * 5000]


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(2, TEXTS[2], "x", 1), (None, "no id", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, ids int").repartition(3)


def test_piecewise_encoding_equals_the_tokenizer(ids):
    rng = random.Random(0)
    texts = TEXTS + ["".join(rng.choice(" \n\tabs'1.,!$\xa0é٣²") for _ in range(30)) for _ in range(4000)]
    for limit in (5, 10_000):
        encoder = tokens.Encoder(tokens.tokenizer_path(), limit)
        for group in tokens.in_slices(texts, 2000):
            assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(group)] == [ids(t) for t in group]
        assert len(encoder) <= limit


def test_words_around_a_line_end_are_remembered_one_by_one(ids):
    encoder = tokens.Encoder(tokens.tokenizer_path(), 100)
    texts = ["One end.\nTwo starts", "an end.\n\nThree", "an end. \nFour", "end.\n"]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == [ids(t) for t in texts]
    assert {" end.", "\n", "Two"} <= encoder.keys() and " end.\nTwo" not in encoder


def test_hilbert_curve_visits_every_cell_and_moves_by_one():
    for dimensions, depth in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << depth)] * dimensions), -1).reshape(-1, dimensions)
        keys = packing.hilbert(cells, depth)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_similar_texts_are_near_on_the_curve():
    import pandas as pd

    words = [[f"{c}{i}" for i in range(300)] for c in ("qu", "xz")]
    texts = [" ".join(random.Random(i).choices(words[i % 2], k=300)) for i in range(40)]
    order = np.argsort(packing.curve_keys(pd.Series(texts))) % 2
    assert np.abs(np.diff(order)).sum() < 8


def test_packing_holds_every_token_once(docs, ids):
    rows = packing.packed(docs).collect()
    whole = defaultdict(list)
    for row in sorted(rows, key=lambda r: r["start"]):
        assert len(row["ids"]) == 4 * row["length"] and row["length"] > 0
        whole[row["doc_id"]].append(row)
    for i, text in [*enumerate(TEXTS), (None, "no id")]:
        got, copies = Counter(), 2 if i == 2 else 1
        for row in whole[i]:
            got.update({(row["start"] + k, int(t)): 1 for k, t in enumerate(np.frombuffer(row["ids"], "<u4"))})
        assert got == {(k, t): copies for k, t in enumerate([*ids(text), 0])}
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append(row)
    for parts in sequences.values():
        parts.sort(key=lambda r: r["offset"])
        ends = np.cumsum([r["length"] for r in parts])
        assert [r["offset"] for r in parts] == [0, *ends[:-1]]
        assert {r["sequence_length"] for r in parts} == {1024 if ends[-1] == 1024 else 1 << int(ends[-1] - 1).bit_length()}
    assert packing.packed(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 7, 8192, 20_000])
def test_segments_round_trip(n):
    rng = np.random.default_rng(n)
    for top, odd in ((1, 1), (300, 2**32), (50_000, 60_000), (2**32, 2**32)):
        values = np.where(rng.random(n) < 0.98, rng.integers(0, top, n), rng.integers(0, odd, n)).astype(np.uint32)
        segment = tokenfile.pack(values)
        assert (tokenfile.unpack(segment) == values).all()
        for start, stop in ((0, 3), (n // 2, n // 2 + 9000), (n, n + 5)):
            assert (tokenfile.unpack(segment, start, stop) == values[start:stop]).all()


def test_outliers_do_not_widen_a_block():
    values = np.arange(8192, dtype=np.uint32) % 256 + 7
    values[::100] = 2**31
    assert len(tokenfile.pack(values)) < 8192 * 1.2


def test_written_segments_give_the_tokens_back(docs, ids):
    rows = tokenfile.documents_of(stored(tokenfile.segments(docs), "test")).collect()
    want = sorted([(i, t) for i, t in enumerate(TEXTS)] + [(2, TEXTS[2])], key=lambda x: x[0])
    start = 0
    for (i, text), row in zip([(None, "no id"), *want], sorted(rows, key=lambda r: r["start"]), strict=True):
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (i, start, len(ids(text)) + 1)
        assert np.frombuffer(row["ids"], "<u4").tolist() == [*ids(text), 2]
        start += row["n_tokens"]
    assert tokenfile.documents_of(stored(tokenfile.segments(docs.limit(0)), "test")).count() == 0


@pytest.fixture(scope="module")
def model():
    return piecemodel.PieceModel(tokens.tokenizer_path("piece_bpe_32k.model"))


def best_score(model, text: str) -> float:
    """Score of the best segmentation by a table over the whole text."""
    best = [0.0] + [-np.inf] * len(text)
    for i in range(len(text)):
        best[i + 1] = max(best[i + 1], best[i] + model.unknown)
        for j in range(i + 1, min(len(text), i + model.longest) + 1):
            if text[i:j] in model.pieces:
                best[j] = max(best[j], best[i] + model.pieces[text[i:j]][1])
    return best[-1]


def test_streaming_search_finds_a_best_segmentation(model):
    scores = {i: s for i, s in model.pieces.values()}
    rng = random.Random(4)
    for _ in range(300):
        text = "".join(rng.choice("theaion▁s") for _ in range(rng.randint(1, 60)))
        found = list(model.stream(text))
        assert "".join(model.processor.id_to_piece(i) for i in found) == text
        assert found == list(model.stream([text]))
        words = text.replace("▁", ", ") + "."
        ids = np.frombuffer(model.encode(words), "<u4").tolist()
        assert sum(scores[i] for i in ids) == pytest.approx(best_score(model, model.dummy + words.replace(" ", "▁")))
        assert sum(scores[i] for i in found) == pytest.approx(best_score(model, text))


def test_ids_are_given_out_before_the_text_ends(model):
    taken = 0

    def endless():
        nonlocal taken
        while True:
            taken += 1
            yield "▁the cat"[taken % 4]

    stream = model.stream(endless())
    for _ in range(5000):
        next(stream)
    assert taken < 5000 * model.longest


def test_pieces_decode_to_the_text(docs, model):
    for text in TEXTS:
        ids = model.encode(text)
        assert model.decode(ids) == model.processor.decode(np.frombuffer(ids, "<u4").tolist()) == (text or "")
    rows = piecemodel.encoded(docs).collect()
    assert len(rows) == docs.count() and all(r["exact"] for r in rows)
    assert {r["doc_id"]: len(r["ids"]) for r in rows}[0] == 0
    assert piecemodel.encoded(docs.limit(0)).count() == 0


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, f"text {i}") for i in range(300)] + [(1000 + i, f"copy {i % 40}") for i in range(160)]
    rows += [(2000 + i, "hot") for i in range(200)] + [(None, None), (None, ""), (5, "text 5"), (5, "text 5")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = sharding.balanced(docs, shards=12).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(i for i, _ in rows)
    shards = defaultdict(list)
    for r in got:
        shards[r["shard"]].append(r["slot"])
    assert set(shards) == set(range(12)) and max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    places = defaultdict(set)
    for r in got:
        places[r["text_crc32"], r["size"]].add(r["shard"])
    assert len(places[zlib.crc32(b"hot"), 19]) <= 5  # needs four shards
    copies = [places[zlib.crc32(f"copy {i}".encode()), 16 + len(f"copy {i}")] for i in range(40)]
    assert sum(len(p) == 1 for p in copies) >= 36
    assert sharding.balanced(docs.limit(0)).count() == 0


def test_copies_meet_where_every_text_has_one(spark):
    docs = spark.createDataFrame([(i, f"text {i % 600}") for i in range(1200)], "doc_id long, text string").repartition(5)
    places, sizes = defaultdict(set), Counter()
    for r in sharding.balanced(docs, shards=7).collect():
        places[r["doc_id"] % 600].add(r["shard"])
        sizes[r["shard"]] += 1
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sum(len(p) == 1 for p in places.values()) >= 580


def test_moves_in_a_ring_take_place():
    moves, returns = sharding.exchanges({(0, 1): 3, (1, 2): 2, (2, 0): 4, (2, 3): 1}, {})
    assert {k: n for k, n in moves.items() if n} == {(0, 1): 2, (1, 2): 2, (2, 0): 2} and not any(returns.values())


def test_moves_keep_every_shard_size():
    moves, returns = sharding.exchanges({(0, 1): 5, (1, 0): 2, (2, 1): 4}, {1: 4, 2: 9})
    change = Counter()
    for (a, b), n in [*moves.items(), *returns.items()]:
        change[a] -= n
        change[b] += n
    assert not any(change.values()) and sum(moves.values()) == 8


def brute(rows: dict, most: int) -> dict:
    out = {}
    for q, x in rows.items():
        near = sorted((-nearest.cosine(np.array(x, float), np.array(y, float)), i) for i, y in rows.items() if i != q)
        out[q] = [i for _, i in near[:most]]
    return out


def test_neighbours_are_exact_on_small_tables(spark):
    rng = np.random.default_rng(1)
    rows = {i: rng.standard_normal(8).tolist() for i in range(60)}
    rows |= {100 + i: rows[3] for i in range(9)} | {200: [2 * v for v in rows[3]]}
    odd = {300: None, 301: [], 302: [0.0] * 8, 303: [None] + [1.0] * 7, 304: [float("nan")] * 8, 305: [float("inf")] * 8}
    table = spark.createDataFrame([*rows.items(), *odd.items(), (3, rows[3])], "vec_id long, vector array<double>")
    got = defaultdict(dict)
    for r in nearest.nearest(table, "vec_id < 400").collect():
        got[r["query_id"]][r["rank"]] = r["vec_id"]
    assert {q: [found[k] for k in sorted(found)] for q, found in got.items()} == brute(rows, 5)
    assert nearest.nearest(table.limit(0), "true").count() == 0


def test_forest_recall(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 64)
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet")
    table = spark.read.parquet(path).select("vec_id", F.col("embedding").alias("vector"))
    rows = {r["vec_id"]: r["vector"] for r in table.collect()}
    unit = np.array(list(rows.values()), float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids, found = np.array(list(rows)), defaultdict(set)
    for r in nearest.nearest(table, "vec_id % 50 = 0").collect():
        found[r["query_id"]].add(r["vec_id"])
    hits = 0
    for q, got in found.items():
        near = unit @ unit[ids == q][0]
        near[ids == q] = -2
        hits += len(got & set(ids[np.argsort(-near)[:5]].tolist()))
    assert len(found) == sum(i % 50 == 0 for i in rows) and hits >= 0.9 * 5 * len(found)


def test_stretches_of_the_curve_follow_its_order_and_split_frequent_keys():
    bounds = np.array([10, 20, 20, 20, 35])
    keys = np.array([5, 11, *[20] * 400, 21, 35, 90])
    parts = packing._stretches(bounds, keys)
    assert parts[0] == 0 and parts[1] == 1 and parts[-3] == 4 and parts[-1] == 5
    assert Counter(parts[2:402].tolist()) == {1: 100, 2: 100, 3: 100, 4: 100}
    assert all(max(parts[keys == a]) <= min(parts[keys == b]) for a, b in zip(sorted(set(keys)), sorted(set(keys))[1:]))


def test_remembered_words_stay_within_their_room():
    path, texts = tokens.tokenizer_path("piece_bpe_32k.model"), [f"some word{i}, and  more{i * 7} ▁ " for i in range(500)]
    little, much = piecemodel.PieceModel(path, room=3000), piecemodel.PieceModel(path)
    assert [little.encode(t) for t in texts] == [much.encode(t) for t in texts]
    assert len(little.known) < 25 < len(much.known)
