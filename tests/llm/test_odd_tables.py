"""Every operator on empty tables, null columns and columns named like its own. All rows are made up for the test."""

import pytest

from handin.llm import (
    benchmark_overlap, chat_examples, common_lines, near_copies, packing, pseudonyms, quality_rules, repeated_passages,
    token_store, tokens, url_filter,
)

NAMES = ["doc", "kept", "found", "given", "spans", "words", "lines", "dropped", "length", "between", "windows", "fingerprint"]
SCHEMA = "doc_id long, text string, " + ", ".join(f"{name} int" for name in NAMES)

ROW_OPERATORS = {
    "common lines": common_lines.drop_common_lines,
    "repeated passages": repeated_passages.drop_repeated_passages,
    "near copies": near_copies.keep_one_per_group,
    "pseudonyms": lambda docs: pseudonyms.pseudonymize(docs, "key"),
}


@pytest.fixture(scope="module")
def docs(spark):
    rest = range(len(NAMES))
    texts = [(1, "call +1 (017) 555-7713 on 2024-02-29"), (None, None), (2, "second text")]
    return spark.createDataFrame([(*r, *rest) for r in texts], SCHEMA)


@pytest.mark.parametrize("name", ROW_OPERATORS)
def test_source_columns_come_back(docs, name):
    got = ROW_OPERATORS[name](docs)
    assert all(tuple(r[n] for n in NAMES) == tuple(range(len(NAMES))) for r in got.collect())
    assert got.count() == 3 and ROW_OPERATORS[name](docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ROW_OPERATORS)
def test_texts_that_are_all_null(docs, name):
    empty = docs.selectExpr("CAST(NULL AS long) AS doc_id", "CAST(NULL AS string) AS text")
    assert {r.text or "" for r in ROW_OPERATORS[name](empty).collect()} == {""}


def test_token_operators(spark, docs, tmp_path):
    vocabulary = tokens.default_vocabulary()
    assert {r.doc_tokens for r in packing.token_pieces(docs.filter("text IS NULL"), vocabulary).collect()} == {1}
    assert packing.packed_documents(docs.limit(0), vocabulary).count() == 0
    for name, rows, n in (("some", docs, 3), ("none", docs.limit(0), 0)):
        token_store.write_tokens(rows, f"{tmp_path}/{name}", vocabulary)
        assert token_store.read_tokens(spark, f"{tmp_path}/{name}").count() == n


def test_benchmark_without_items_or_documents(spark, docs):
    items = spark.createDataFrame([(None, None), (1, "second text")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in benchmark_overlap.find_leaks(docs, items).collect()] == [(2, 1)]
    assert benchmark_overlap.find_leaks(docs.limit(0), items).count() == 0
    assert benchmark_overlap.find_leaks(docs, items.limit(0)).count() == 0


def test_conversations_of_nulls(spark):
    turns = spark.createDataFrame([(None, None, None, None)] * 2, "conv_id long, turn int, role string, text string")
    assert [(r.conv_id, r.n_turns, r.loss_chars) for r in chat_examples.chat_report(turns).collect()] == [(None, 2, 0)]
    assert chat_examples.chat_report(turns.limit(0)).count() == 0


def test_urls_without_labels(spark):
    labelled = spark.createDataFrame([(None, True), ("https://a.example/", None)], "url string, blocked boolean")
    pages = spark.createDataFrame([(None, None), (1, "https://a.example/x")], "page_id long, url string")
    judged = url_filter.judge_urls(pages, [], url_filter.UrlClassifier(labelled)).collect()
    assert {(r.page_id, r.host, r.rule, r.verdict) for r in judged} == {(None, "", None, "allow"), (1, "a.example", None, "allow")}
    assert url_filter.judge_urls(pages.limit(0), [], url_filter.UrlClassifier(labelled)).count() == 0


def test_quality_without_words_or_labels(spark, docs):
    statistics = quality_rules.text_statistics(docs.filter("text IS NULL")).first()
    assert statistics.n_words == 0 and all(statistics[f] == 0 for f in quality_rules.FEATURES)
    labels = spark.createDataFrame([(None, 0), (1, None)], "doc_id long, quality int")
    assert quality_rules.rules_from_labels(docs, labels).rules == []
