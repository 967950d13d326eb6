"""Text, listing and account jobs against reference SQL, plus fixtures."""

from __future__ import annotations

import pytest

from linecraft.plans import accounts, listings, text
from linecraft.functions.text import tokens
from tests.support import assert_same_rows, duckdb_rows, spark_rows

SQL_CASES = [
    ("word_count", text.word_count, text.WORD_COUNT_SQL),
    ("text_tokens", text.text_tokens, text.TEXT_TOKENS_SQL),
    ("word_count_by_file", text.word_count_by_file, text.WORD_COUNT_BY_FILE_SQL),
    ("top_words_per_file", text.top_words_per_file, text.TOP_WORDS_PER_FILE_SQL),
    ("text_lines", text.text_lines, text.TEXT_LINES_SQL),
    ("lines_with_offsets", text.lines_with_offsets, text.LINES_WITH_OFFSETS_SQL),
    ("listing_postings", listings.listing_postings, listings.LISTING_POSTINGS_SQL),
    ("extract_listing_columns", listings.extract_listing_columns, listings.EXTRACT_LISTING_COLUMNS_SQL),
    ("product_search_index", listings.product_search_index, listings.PRODUCT_SEARCH_INDEX_SQL),
    ("term_document_frequency", listings.term_document_frequency, listings.TERM_DOCUMENT_FREQUENCY_SQL),
    ("load_accounts_table", accounts.load_accounts_table, accounts.LOAD_ACCOUNTS_TABLE_SQL),
    ("shell_user_counts", accounts.shell_user_counts, accounts.SHELL_USER_COUNTS_SQL),
    ("accounts_rejects", accounts.accounts_rejects, accounts.ACCOUNTS_REJECTS_SQL),
    ("shell_counts_by_host", accounts.shell_counts_by_host, accounts.SHELL_COUNTS_BY_HOST_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(spark_rows(job(spark, data_dir)), duckdb_rows(sql, data_dir))


def test_tokenizer_keeps_vertical_tab_and_case(spark):
    df = spark.createDataFrame([(" The the\tthe,  the\n\na\x0bb",)], "s string")
    assert df.select(tokens("s")).first()[0] == ["The", "the", "the,", "the", "a\x0bb"]


def test_offsets_fixture(spark):
    files = spark.createDataFrame([("p", "ab\r\né\n\nz"), ("q", ""), ("r", "x\r")], "path string, body string")
    from linecraft.sources.lines import lines_with_offsets

    rows = sorted(tuple(r) for r in lines_with_offsets(files).collect())
    assert rows == [("p", 0, "ab"), ("p", 4, "é"), ("p", 7, ""), ("p", 8, "z"), ("r", 0, "x")]


def test_index_fixture(spark):
    from linecraft.operators.text import explode_postings, inverted_index

    lines = spark.createDataFrame(
        [("b.example tea tea cups",), ("a.example tea pots",), ("",), ("c.example",)], "line string")
    got = {r.term: r.urls for r in inverted_index(explode_postings(lines)).collect()}
    assert got == {"cups": ["b.example"], "pots": ["a.example"],
                   "tea": ["a.example", "b.example", "b.example"]}


def test_account_fixture(spark):
    # Made-up account lines for the test; no real users or passwords.
    lines = spark.createDataFrame([(line,) for line in [
        "ann:x:1:1:Ann:/home/ann:/bin/bash", 'bob:x:oops:1:"Bob:/home/bob:/bin/sh',
        "cy:x:3:1::/home/cy:/bin/sh:extra", "di:x:4:1::/home/di:", "ed:x:5"]], "line string")
    rows = accounts.parse_accounts(lines).collect()
    assert len(rows) == 5 and rows[1].uid is None and rows[1].userinfo == '"Bob'
    counts = {r.shell: r["count"] for r in accounts.count_by(accounts.parse_accounts(lines), ["shell"]).collect()}
    assert counts == {"/bin/bash": 1, "/bin/sh": 2, "": 1, None: 1}


def test_approx_words_within_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = {r.word: r["count"] for r in text.word_count(spark, data_dir).collect()}
    total = sum(exact.values())
    top = text.approx_top_words(spark, data_dir).collect()
    assert len(top) == min(100, len(exact))
    for r in top:
        assert abs(r["count"] - exact[r.word]) <= 0.001 * total
    tenth = sorted(exact.values(), reverse=True)[min(100, len(exact)) - 1]
    reported = {r.word for r in top}
    assert all(w in reported for w, c in exact.items() if c > tenth + 0.002 * total)
    d = text.approx_distinct_words(spark, data_dir).first()
    assert d.tokens == total and abs(d.distinct_words - len(exact)) <= 0.05 * len(exact)


def test_ingest_once_keeps_existing_target(spark, data_root, scratch_dir):
    target = f"{scratch_dir}/landed"
    first = text.ingest_text_files_once(spark, f"{data_root}/sf0.001", target)
    n = first.count()
    second = text.ingest_text_files_once(spark, f"{data_root}/sf0.01", target)
    assert second.count() == n
    again = text.ingest_and_word_count(spark, f"{data_root}/sf0.01", target)
    assert again.count() > 0
