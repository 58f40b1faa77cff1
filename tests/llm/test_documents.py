"""Text operators against plain Python versions, on small rows with nulls, repeats and odd texts."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
import xxhash

from wattline.llm import katz, mixing, sentencepiece_rounds, simhash, token_files, toxicity

FOLDER = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, source string, fingerprint string, component string"
BASE = " ".join(f"word{i}" for i in range(300))


@pytest.fixture(scope="module")
def docs(spark):
    near = [BASE.replace("word7 ", f"other{i} ") for i in range(4)]
    texts = [None, "", "  \n ", "One two", "a\x1cb  c　 d\r\n", "x" * 5000, "é①▁😀 " * 50, BASE, BASE, *near, "Aa bB\tcC dd"]
    rows = [(i, t, [None, "a", "b", "c"][i % 4], "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], (None, BASE, None, None, None)], SCHEMA)


def test_fingerprints_and_components_match_all_pairs(docs):
    def plain(text):
        words = (text or "").encode().lower().split()
        parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    rows = [r for r in docs.collect() if r.doc_id is not None]
    prints = {r.doc_id: plain(r.text) for r in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    found = simhash.near_copies(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        if r.doc_id is not None:
            assert (r.fingerprint % (1 << 64), r.component_id) == (prints[r.doc_id], root[r.doc_id])
    kept = {r.doc_id for r in simhash.drop_near_copies(docs).collect()}
    assert kept == {i for i in prints if root[i] == i} | {None}


def test_anchors_find_every_pair_within_three_bits(spark):
    picks = random.Random(3)
    rows = []
    for i in range(300):
        value = picks.getrandbits(64)
        other = value
        for bit in picks.sample(range(64), 3):
            other ^= 1 << bit
        rows += [(2 * i, value), (2 * i + 1, other)]
    batch = spark.createDataFrame([(n, v - (v >> 63 << 64)) for n, v in rows], "node long, fingerprint long").toArrow().to_batches()
    anchors = defaultdict(set)
    for b in simhash._to_anchors(iter(batch), 3):
        for anchor, node in zip(b["anchor"].to_pylist(), b["node"].to_pylist(), strict=True):
            anchors[node].add(anchor)
    assert all(anchors[2 * i] & anchors[2 * i + 1] for i in range(300))


def test_token_files_round_trip(spark, docs, tmp_path):
    file = os.path.join(FOLDER, "byte_bpe_50k.json")
    token_files.write_token_files(docs, file, f"{tmp_path}/store")
    library = tokenizers.Tokenizer.from_file(file)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    found = sorted(token_files.read_token_files(spark, f"{tmp_path}/store").collect(), key=lambda r: r.start)
    start = 0
    for row, got in zip(rows, found, strict=True):
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 0]
        assert (got.doc_id, got.start, got.n_tokens, got.ids) == (row.doc_id, start, len(ids), ids)
        assert got.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_pieces_equal_the_library(docs):
    file = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    for r, text in zip(sentencepiece_rounds.encode_texts(docs, file, output="decoded").collect(), [r.text or "" for r in docs.collect()], strict=True):
        assert r.ids == [*library.encode(text), library.eos_id()] and r.decoded == library.decode(r.ids)
    encoder, picks = sentencepiece_rounds.PieceEncoder(file), random.Random(1)
    words = ["▁" + "".join(picks.choice("aabcdheitonsrl ▁é") for _ in range(picks.randint(0, 40))).replace(" ", "") for _ in range(3000)]
    ids, lengths = encoder.encode_words(words)
    for word, got in zip(words, np.split(ids, np.cumsum(lengths)[:-1]), strict=True):
        assert got.tolist() == library.encode(word[1:]) or word == "▁"


def test_mix_meets_targets(spark, docs):
    sizes = random.Random(2)
    rows = [(i, " ".join(["w"] * sizes.randint(1, 60)), f"s{i % 5}") for i in range(2000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    for _, part in mixed.groupby("source"):
        assert abs((part["size"] * part.copies).sum() - part.target.iloc[0]) <= 60
    assert mixed.copies.between(0, 2).all()
    assert abs(mixed.groupby("source").target.first().sum() - 1.5 * mixed["size"].sum()) < 1e-6 * mixed["size"].sum()
    odd = mixing.mix_sources(docs).toPandas()
    assert len(odd) == len(docs.select("doc_id", "source", "text").distinct().collect())
    assert (odd["size"] * odd.copies).sum() <= 2 * odd["size"].sum()
    repeated = mixing.apply_mix(docs, mixing.mix_sources(docs))
    assert repeated.columns == docs.columns


def test_language_model_matches_counting(spark, docs):
    marked = docs.selectExpr("*", "coalesce(doc_id % 3 = 1, false) AS held_out")
    rows = marked.collect()
    tokens = lambda r: [*(r.text or "").encode().lower().split(), b"\n"]
    words, pairs = Counter(), Counter()
    for r in rows:
        if not r.held_out:
            words.update(tokens(r))
            pairs.update(zip([b"\n", *tokens(r)], tokens(r), strict=False))
    sums = lambda c: katz.Counts(sum(c.values()), len(c), tuple(Counter(c.values())[n] for n in range(1, katz.SMALL + 2)))
    single, kept = sums(words), sums(pairs).discounts()
    chance = lambda w: float(single.word_probability(np.array([words[w]]))[0])
    assert math.isclose(sum(map(chance, words)) + chance(b"never seen"), 1)
    share = lambda h, w: kept[min(pairs[h, w], katz.SMALL + 1)] * pairs[h, w] / words[h]
    after = defaultdict(list)
    for h, w in pairs:
        after[h].append(w)
    weight = {h: (1 - sum(share(h, w) for w in ws)) / (1 - sum(map(chance, ws))) for h, ws in after.items()}
    found = Counter()
    for r in katz.score_documents(marked, chunk_tokens=400).collect():
        found[r.doc_id, r.n_tokens, r.n_known, round(r.score, 6)] += 1
        assert r.train_tokens == single.tokens
    expected = Counter()
    for r in rows:
        score = sum(math.log10(share(h, w) if pairs[h, w] else weight.get(h, 1) * chance(w)) for h, w in zip([b"\n", *tokens(r)], tokens(r), strict=False))
        expected[r.doc_id, len(tokens(r)), sum(w in words for w in tokens(r)), round(score, 6)] += 1
    assert found == expected


def test_toxicity_on_held_out_rows(spark):
    picks = random.Random(5)
    rows = []
    for i in range(600):
        text = [f"w{picks.randint(0, 200)}" for _ in range(80)]
        if i % 5 == 0:
            # Made-up insults.
            text[picks.randint(0, 79)] = picks.choice(["grobnik", "snarfel"])
            text[picks.randint(0, 79)] = picks.choice(["grobniker", "snarfels"])
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    table = spark.createDataFrame([*rows, (None, None, None), (9999, None, 0)], "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(table, toxicity.fit_toxicity(table, table.where("doc_id % 2 = 0"))).where("doc_id % 2 = 1").toPandas()
    assert (scored[scored.toxic == 1].toxicity >= 0.7).mean() > 0.95
    assert (scored[scored.toxic == 0].toxicity < 0.7).all()
    assert toxicity.drop_toxic(table, table.limit(0)).count() == table.count()


def test_toxicity_by_how_often_a_beginning_occurs(spark):
    picks = random.Random(6)
    rows = []
    for i in range(600):
        # Made-up insults: different words with one beginning, which clean texts hold once.
        insults = [f"grob{picks.randint(0, 10**6)}" for _ in range(6 if i % 5 == 0 else 1)]
        rows.append((i, " ".join([*(f"w{picks.randint(0, 200)}" for _ in range(200)), *insults]), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(table, toxicity.fit_toxicity(table, table.where("doc_id % 2 = 0"))).where("doc_id % 2 = 1").toPandas()
    assert (scored[scored.toxic == 1].toxicity >= 0.7).mean() > 0.95
    assert (scored[scored.toxic == 0].toxicity < 0.7).all()


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    model = os.path.join(FOLDER, "piece_bpe_32k.model")
    assert simhash.near_copies(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert sentencepiece_rounds.encode_texts(none, model).count() == 0
    assert katz.score_documents(none.selectExpr("*", "true AS held_out")).count() == 0
    token_files.write_token_files(none, os.path.join(FOLDER, "byte_bpe_50k.json"), f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0
