"""Stages of the pipeline on a few documents made up for the test."""

import random

import pytest

import corpus_pipeline

#: Columns named like the operators' own ones, beside those of documents.
SCHEMA = "doc_id long, text string, n_chars int, doc string, id int, piece string, lines int, hash long, start string"


def prose(seed, n_words=60):
    """Words drawn at random, so that two texts share no passage."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghiklmnoprstu", k=draw.randint(3, 9))) for _ in range(n_words))


ITEM = prose("item", 30)


def row(doc_id, text):
    return doc_id, text, None if text is None else len(text), "a", 1, "b", 2, 3, None


@pytest.fixture(scope="module")
def docs(spark):
    plain = [row(i, f"Footer\n{prose(i)}") for i in range(12)]
    odd = [
        row(20, None),
        row(21, ""),
        row(22, "too short"),
        row(23, "again and " * 40),
        row(None, prose("null id")),
        row(24, prose("repeated row")),
        row(24, prose("repeated row")),
        row(25, prose("copy", 400)),
        row(26, prose("copy", 400) + " changed"),
        row(27, f"{prose('before')} {ITEM.upper()} {prose('after')}"),
        row(28, prose("long", 30_000)),
    ]
    return spark.createDataFrame(plain + odd, SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Folder with the labels and the benchmark that stages read, nulls included."""
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, 1, 0) for i in range(12)] + [(22, 0, 0), (None, 0, None), (25, None, None), (99, 0, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, ITEM), (2, None), (3, ""), (None, "no text says this"), (1, ITEM)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_tables(spark, tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("labels", "benchmark", "documents"):
        source = f"{tables}/{name}.parquet"
        table = spark.createDataFrame([], SCHEMA) if name == "documents" else spark.read.parquet(source).limit(0)
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


PLAIN = list(range(12))


def test_quality_stage_rejects_short_and_repetitive_texts(spark, docs, tables):
    kept = corpus_pipeline.quality_rules(spark, docs, tables)
    assert kept.schema == docs.schema
    assert ids(kept) == [*PLAIN, 24, 24, 25, 26, 27, 28, None]


def test_line_stage_counts_what_it_keeps(spark, docs, tables):
    kept = corpus_pipeline.line_dedup(spark, docs, tables)
    assert kept.schema.names == docs.schema.names
    texts = {r.doc_id: r for r in kept.collect()}
    assert all(texts[i].text == prose(i) for i in PLAIN) and texts[22].text == "too short" and texts[20].text == ""
    assert all(r.n_chars == len(r.text) for r in texts.values()) and kept.count() == docs.count()


def test_near_dedup_stage_keeps_one_of_each_group(spark, docs, tables):
    kept = corpus_pipeline.near_dedup(spark, docs, tables)
    assert kept.schema == docs.schema
    # Texts without words are copies of each other.
    assert ids(kept) == [*PLAIN, 20, 22, 23, 24, 25, 27, 28, None]


def test_near_dedup_stage_keeps_unrelated_texts_without_an_id_of_their_own(spark, tables):
    texts = [(i, prose(f"{i} {n}")) for i in (None, 7) for n in range(4)]
    copies = [(None, prose("None 0")), (7, prose("7 0"))]
    docs = spark.createDataFrame([row(*r) for r in texts + copies], SCHEMA)
    kept = corpus_pipeline.near_dedup(spark, docs, tables).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted((i or 0, t) for i, t in texts)


def test_decontamination_stage_drops_documents_with_an_item(spark, docs, tables):
    kept = corpus_pipeline.decontamination(spark, docs, tables)
    assert kept.schema == docs.schema
    assert ids(kept) == [i for i in ids(docs) if i != 27]


def test_packing_stage_places_every_row(spark, docs, tables):
    packed = corpus_pipeline.packing(spark, docs, tables).collect()
    assert sum(r.start == 0 for r in packed) == docs.count()
    used = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 2048


def test_every_stage_takes_empty_tables(spark, docs, empty_tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), empty_tables).count() == 0
    assert corpus_pipeline.run(spark, empty_tables).count() == 0
    # Without labels only the basic checks decide; without items nothing is contaminated.
    assert 27 in ids(corpus_pipeline.quality_rules(spark, docs, empty_tables))
    assert ids(corpus_pipeline.decontamination(spark, docs, empty_tables)) == ids(docs)
