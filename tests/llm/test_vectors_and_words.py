"""Whitening, spelling variants and byte pairs against brute force, on small rows with nulls, repeats and odd values made up for the test."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from handin.llm import byte_pairs, spelling_variants, tokens, whitening

NOT_A_NUMBER, INFINITE = float("nan"), float("inf")


def test_whitening(spark):
    random.seed(1)
    plain = [(i, [random.gauss(0, s) for s in (1, 2, 3, 4)]) for i in range(60)]
    usable = [*plain, *[(70, [0.5, 0.5, 0.5, 0.5])] * 30, (None, [9.0, 0.0, 0.0, 0.0])]
    odd = [(80, None), (81, []), (82, [1.0, None, 0.0, 0.0]), (83, [NOT_A_NUMBER] * 4), (84, [INFINITE] * 4), (85, [1.0])]
    rows = [(i, v, "mine") for i, v in [*usable, *odd]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string").repartition(5)
    found = whitening.whiten(table, components=3).collect()

    x = np.array([[int(np.floor(1024 * c)) + 100_000 for c in v] for _, v in usable])
    apart = len(x) * x - x.sum(axis=0)
    centred = apart / len(x)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    want = np.abs(centred @ vectors / np.sqrt(values))[:, ::-1]
    key = lambda r: (r[0] is not None, *r)
    expected = sorted(
        ((i, k + 1, len(x), int(d @ d), w[k]) for (i, _), d, w in zip(usable, apart, want) for k in range(3)), key=key
    )
    got = sorted(((r.vec_id, r.component, r.n, int(r.deviation), abs(r.whitened)) for r in found), key=key)
    assert [r[:4] for r in got] == [r[:4] for r in expected]
    np.testing.assert_allclose([r[4] for r in got], [r[4] for r in expected], atol=1e-9)
    for r in found:
        assert r.explained == pytest.approx(values[-r.component] / values.sum()) and r.identity_error < 1e-9
    assert whitening.whiten(table.limit(0)).count() == 0
    assert whitening.whiten(table.filter("vec_id = 70")).count() == 0  # equal vectors do not vary


def test_deviation_beyond_64_bits(spark):
    rows = [(i, [x]) for i, x in enumerate((0.0, 1e9, 3e9))]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id int, embedding array<double>"), zero=0).collect()
    x = [int(v) * 1024 for _, (v,) in rows]
    assert {r.vec_id: int(r.deviation) for r in found} == {i: (3 * v - sum(x)) ** 2 for i, v in enumerate(x)}


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("cell_words", [4, 8192])
def test_spelling_variants(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling_variants, "CELL_WORDS", cell_words)
    random.seed(2)
    words = {"".join(random.choice("abé") for _ in range(random.choice((3, 4, 4, 5)))) for _ in range(90)}
    counts = {w: random.choice((1, 2, 3, 40, 900)) for w in sorted(words)} | {"ab": 50, "漢字漢字": 2, "漢字漢": 30}
    rows = [(w, "mine") for w, n in counts.items() for _ in range(n)] + [(None, "mine"), ("", "mine")]
    frame = spark.createDataFrame(rows, "word string, root string")
    found = spelling_variants.group_spellings(frame, least_length=3, least_count=2).collect()

    kept = {w: n for w, n in counts.items() if len(w) >= 3 and n >= 2}
    near = {w: [v for v in kept if one_apart(w, v)] for w in kept}
    best = {w: min(near[w], key=lambda v: (-kept[v], v)) for w in kept if near[w]}
    form = {w: v for w, v in best.items() if kept[v] >= 10 * kept[w]}

    def root(word):
        return root(form[word]) if word in form else word

    expected = {(w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert any(v in form for v in form.values())
    assert spelling_variants.group_spellings(frame.limit(0)).count() == 0


def test_word_occurrences(spark):
    texts = [None, "", "Straße ÀÉÎÕÜàé x_ABCDEFG-hijklmn1opqrstuv", "a" * 30_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    want = [(i, lower(w)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7]
    assert sorted(map(tuple, spelling_variants.word_occurrences(frame).collect())) == sorted(want)


PARTS = [
    "a", "aa", "the", "ing", " ", "  ", "\n", "'", "'s", "'re", "é", "漢", "1", "23", "...", "$$", "\xa0", "한글", "🙂",
    "x" * 50, " " * 40, "#" * 30, "<|endoftext|>", "\x1c", "\x85",
]


@pytest.fixture(scope="module")
def texts():
    """Random mixtures of hard cases, some with words of thousands of characters."""
    random.seed(3)
    found = ["".join(random.choices(PARTS, k=random.randrange(60))) for _ in range(400)]
    return found + [random.choice(PARTS) * random.randrange(3000) + t for t in found[:60]]


def test_streamed_ids_equal_those_of_the_tokenizer(texts):
    plain = Tokenizer.from_file(tokens.default_vocabulary())
    plain.encode_special_tokens = True
    table = byte_pairs.word_table(tokens.default_vocabulary())
    for text in texts:
        ids = plain.encode(text, add_special_tokens=False).ids
        stream, found, at = byte_pairs.TokenStream(table), b"", 0
        while at < len(text):
            size = random.choice((1, 2, 3, 10, 100, 700))
            found += stream.push(text[at : at + size])
            at += size
            assert len(stream.word) <= 2 * table.pairs.lookahead and len(stream.held) <= byte_pairs.LONG_WORD + 1
        found += stream.push("", last=True)
        assert np.frombuffer(found, "<u4").tolist() == ids
        decoder = byte_pairs.TextStream(table.pairs)
        assert "".join(decoder.push(found[i : i + 4]) for i in range(0, len(found), 4)) + decoder.push(b"", True) == text


def test_documents_survive_encoding_and_decoding(spark, texts):
    rows = [*enumerate([None, "", *texts]), (None, "one"), (3, "one")]
    frame = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, ids string")
    vocabulary = tokens.default_vocabulary()
    encoded = byte_pairs.encode_texts(frame, vocabulary)
    decoded = byte_pairs.decode_ids(encoded, vocabulary)
    key = lambda r: (r[0] is not None, r[0], r[1])
    assert sorted(((r.doc_id, r.text) for r in decoded.collect()), key=key) == sorted(((i, t or "") for i, t in rows), key=key)
    assert byte_pairs.decode_ids(encoded.limit(0), vocabulary).count() == 0
    assert byte_pairs.decode_ids(encoded.limit(1).select(F.lit(None).cast("binary").alias("ids")), vocabulary).first().text == ""
