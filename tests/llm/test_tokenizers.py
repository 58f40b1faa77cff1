"""Encoders and the alignment of tokenizers against the libraries and plain versions, also on odd and very long texts."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from wattline.llm import alignment, bpe_prefixes, sentencepiece_rounds

FOLDER = os.environ.get("TOKENIZER_DIR", "")
WORDS, BYTES, PIECES = (os.path.join(FOLDER, f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))
PICK = random.Random(4)


def made_up(alphabet: str, length: int) -> str:
    return "".join(PICK.choice(alphabet) for _ in range(length))


#: Made up for the tests.
TEXTS = [
    None, "", " ", "\n", "One two", "it's We'LL  don't\t3.14", "a\x1cb  c　 d\r\n", " \r\n {\r\n  x();\r\n}", "İstanbul ΑΣ é ́ ﬁ",
    "x<|endoftext|>y <|startoftext|><|endoftext|", "a▁b", "▁", "tail \n", "\n\nhead", "中文字典" * 60, "aaaa" * 90,
    *(made_up("aabcdheitonsrl é①😀'\n\t\x1c한Σ0", PICK.randint(0, 90)) for _ in range(150)),
    *(made_up("ainthesrouw ", PICK.randint(0, 3000)) for _ in range(20)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "One two", None, None)], "doc_id long, text string, pairs string, a string")


def test_prefix_encoding_equals_the_library(docs):
    library = tokenizers.Tokenizer.from_file(WORDS)
    found = bpe_prefixes.encode_texts(docs, WORDS, output="decoded").collect()
    for row, text in zip(found, [r.text or "" for r in docs.collect()], strict=True):
        assert row.ids == library.encode(text, add_special_tokens=False).ids, text
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False)


def test_pair_test_agrees_with_merging():
    encoder = bpe_prefixes.PrefixEncoder(WORDS)
    inner = [i for i, name in encoder.names.items() if name.isascii() and name.isalpha() and len(name) < 6]
    for _ in range(3000):
        a, b = PICK.choice(inner), PICK.choice(inner)
        text = encoder.names[a] + encoder.names[b] + "¡"  # the sign keeps both tokens inside the word
        ids = encoder.library.model.tokenize(text)
        if len(ids) == 3:
            assert encoder.can_follow(a, b) == ([t.id for t in ids[:2]] == [a, b])


@pytest.mark.parametrize("alphabet", ["ainthesrouwABC012+/", "a", "中文字典学习", "the);{}\r"])
def test_long_texts_without_spaces(alphabet):
    text = made_up(alphabet, 200_000)
    ids, _ = sentencepiece_rounds.PieceEncoder(PIECES).encode_words([sentencepiece_rounds.MARK + text])
    assert ids.tolist() == sentencepiece.SentencePieceProcessor(model_file=PIECES).encode(text)
    encoder = bpe_prefixes.PrefixEncoder(WORDS)
    assert encoder.encode_chunks([text])[0].tolist() == encoder.library.encode(text, add_special_tokens=False).ids


def plain_alignment(text, a_library, b_library):
    """Groups and links of one text, from the byte ranges of all tokens."""
    whole = (" " + text).encode()
    a_ids = a_library.encode(" " + text, add_special_tokens=False).ids if text else []
    b_ids = b_library.encode(text)
    a_sizes = [len(a_library.id_to_token(i)) for i in a_ids]
    pieces = [b_library.id_to_piece(i) for i in b_ids]
    b_bytes = [bytes([int(p[3:-1], 16)]) if b_library.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b_ids, pieces, strict=True)]
    if not text or b"".join(b_bytes) != whole:
        return [], [], [], []
    ranges = lambda sizes: [(sum(sizes[:i]), sum(sizes[: i + 1])) for i in range(len(sizes))]
    a, b = ranges(a_sizes), ranges(list(map(len, b_bytes)))
    links = [(a_ids[i], b_ids[j]) for i, x in enumerate(a) for j, y in enumerate(b) if x[0] < y[1] and y[0] < x[1]]
    cuts = sorted({e for _, e in a} & {e for _, e in b})
    inside = lambda ids, places, low, high: ",".join(str(i) for i, (s, e) in zip(ids, places, strict=True) if low <= s and e <= high)
    groups = [f"{inside(a_ids, a, low, high)}|{inside(b_ids, b, low, high)}" for low, high in zip([0, *cuts], cuts, strict=False)]
    return a_ids, b_ids, groups, links


def test_alignment_matches_byte_ranges(docs):
    short = docs.where("text is null or length(text) < 500")
    a_library, b_library = tokenizers.Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_library.encode_special_tokens = True
    plain = [plain_alignment(r.text or "", a_library, b_library) for r in short.collect()]
    documents = Counter(pair for *_, links in plain for pair in set(links))
    most = Counter()
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    expected = Counter()
    for row, (a_ids, b_ids, groups, links) in zip(short.collect(), plain, strict=True):
        best = sum(documents[p] == most[p[0]] for p in links)
        expected[row.doc_id, len(a_ids), len(b_ids), len(groups), len(links), ";".join(groups), best, sum(documents[p] for p in links)] += 1
    for common in (100_000, 3):
        assert Counter(map(tuple, alignment.add_pair_support(alignment.align_texts(short, BYTES, PIECES), common).collect())) == expected


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert bpe_prefixes.encode_texts(none, WORDS).count() == 0
    assert alignment.add_pair_support(alignment.align_texts(none, BYTES, PIECES)).count() == 0
