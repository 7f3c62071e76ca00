"""Tests for license notice detection. The notices here are synthetic and grant no license."""

import pytest

from recallgap.llm import queries, queries_sql
from recallgap.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from recallgap.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.support import assert_matches_sql, sorted_rows, sample_data_dir

BASE_COLUMNS = ("n_words", "n_base", "first_word", "last_word", "base_labels")


def test_base_phrases_are_counted_and_located(spark):
    cases = {
        None: (0, 0, None, None, ""),
        "?!": (0, 0, None, None, ""),
        "CC-BY": (2, 1, 0, 0, "cc-by"),
        "by cc cc_by\ncc by cc": (7, 2, 2, 4, "cc-by"),
        "ALL rights, reserved. General Public License": (6, 2, 0, 3, "gpl,reserved"),
        "reserved rights reserved all rights": (5, 0, None, None, ""),
        "écc by all\u00a0rights reserved general public licenses": (
            7,
            0,
            None,
            None,
            "",
        ),
        "word " * 300_000
        + "all rights reserved": (300_003, 1, 300_000, 300_000, "reserved"),
    }
    rows = sorted_rows(
        scan_licenses(add_conflicting_columns(documents(spark, cases))),
        "doc_id",
        *BASE_COLUMNS,
    )
    assert [row[1:] for row in rows] == list(cases.values())


def test_each_template_matches_its_own_text(spark):
    result_df = scan_licenses(
        documents(spark, [f"Intro. {t.text} Outro." for t in LICENSE_TEMPLATES])
    )
    for row, template in zip(
        result_df.orderBy("doc_id").collect(), LICENSE_TEMPLATES, strict=True
    ):
        assert (template.label, 1.0) in [notice[1:] for notice in row["notices"]]


def test_match_requires_all_key_phrases_in_close_proximity(spark):
    texts = [
        "It is licensed under the Apache License (see below), Version 2.0.",
        "Licensed under the Apache License, Version 1.1.",
        "The Apache License" + " and so on" * 20 + " version 2.0",
        "A license for the Apache helicopter, version 2.0",
    ]
    rows = sorted_rows(
        scan_licenses(documents(spark, texts)), "doc_id", "labels", "score"
    )
    assert rows[0][1] == "apache-2.0" and 0 < rows[0][2] < 1
    assert [row[1:] for row in rows[1:]] == [("", 0.0)] * 3


def test_case_folding_is_ascii_only_and_templates_require_key_phrase(spark):
    docs_df = documents(spark, ["KEEP OUT", "\N{KELVIN SIGN}EEP OUT"])
    result_df = scan_licenses(docs_df, [LicenseTemplate("private", "{keep out}")])
    assert sorted_rows(result_df, "doc_id", "labels") == [(0, "private"), (1, "")]
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(docs_df, [LicenseTemplate("vague", "keep out")])


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = documents(
        spark, [(1, "cc by"), (1, "cc by"), (1, "by cc"), (None, "cc by")]
    )
    assert sorted_rows(scan_licenses(docs_df), "doc_id", "n_base") == [
        (1, 0),
        (1, 1),
        (None, 1),
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_base_columns_match_reference_sql_without_python_udfs(spark, tmp_path):
    edge_case_df = documents(
        spark, [*EDGE_CASE_TEXTS, *(f"{text} cc by" for text in EDGE_CASE_TEXTS)]
    )
    edge_case_df.toPandas().to_parquet(tmp_path / "documents.parquet")
    for data_dir in (sample_data_dir("sf0.01"), str(tmp_path)):
        result_df = queries.license_findings(spark, data_dir)
        assert_matches_sql(
            result_df.select("doc_id", *BASE_COLUMNS),
            queries_sql.BASE_LICENSE_PHRASES,
            data_dir,
        )
    assert "Python" not in result_df._jdf.queryExecution().toString()
