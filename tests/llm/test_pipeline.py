"""Tests for the document-to-batch pipeline, using a synthetic corpus with one case per stage."""

from collections import Counter

import pytest

import corpus_pipeline
from claimspan.llm.tables import DOCUMENTS
from tests.llm.support import make_documents_df, generate_text, with_conflicting_columns
from tests.support import rows


def generate_multiline_text(seed: int, language: str) -> str:
    return "\n".join(generate_text(10 * seed + line, 25, language) for line in range(4))


def generate_corpus() -> list[tuple]:
    languages = ["en", "de", "fr", "es"] * 15
    clean_rows = [
        (n, generate_multiline_text(n, lang), lang, f"source {n % 3}")
        for n, lang in enumerate(languages)
    ]
    single_line_text = generate_text(5_000, 200)
    return [
        *clean_rows,
        (100, None, "en", "source 0"),
        (101, "12 34 ?!", "en", "source 0"),
        (102, clean_rows[0][1], "en", "source 1"),
        (103, f"{clean_rows[4][1]}\n{generate_text(6_000, 30)}", "en", None),
        (104, single_line_text, None, "source 2"),
        (105, f"{single_line_text} thing", "en", "source 2"),
    ]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    make_documents_df(spark, generate_corpus()).write.parquet(
        str(tmp_path / DOCUMENTS.file_name)
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    language_df, line_dedup_df, jaccard_dedup_df, mixed_df = stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / f"{name}.parquet"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]

    def collect_ids(df) -> list[int]:
        return [doc_id for (doc_id,) in rows(df, "doc_id")]

    assert all(df.dtypes == list(DOCUMENTS.columns.items()) for df in stage_dfs)
    assert collect_ids(language_df) == [*range(60), 102, 103, 104, 105]
    assert rows(language_df.filter("doc_id = 104"), "lang") == [("en",)]
    assert collect_ids(line_dedup_df) == [*range(60), 103, 104, 105]
    unique_line = generate_text(6_000, 30)
    assert rows(jaccard_dedup_df.filter("doc_id = 103"), "text", "n_chars") == [
        (unique_line, len(unique_line))
    ]
    assert collect_ids(jaccard_dedup_df) == [*range(60), 103, 104]
    assert set(collect_ids(mixed_df)) <= set(collect_ids(jaccard_dedup_df))
    assert set(Counter(collect_ids(mixed_df)).values()) == {1, 2}
    assert collect_ids(packed_df) == collect_ids(mixed_df)


def test_shared_paragraph_and_boilerplate_are_deduplicated_before_mixing(
    spark, tmp_path
):
    paragraph = generate_text(7_000, 60)
    unique_texts = [generate_multiline_text(n, "en") for n in range(12)]
    shared_lines = [paragraph] * 2 + ["Then shing ered."] * 10
    corpus = [
        (n, f"{unique_texts[n]}\n{line}", "en", "source")
        for n, line in enumerate(shared_lines)
    ]
    make_documents_df(spark, corpus).write.parquet(str(tmp_path / DOCUMENTS.file_name))
    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    jaccard_dedup_df = spark.read.parquet(
        str(tmp_path / "out" / "jaccard_join.parquet")
    )
    expected = [(n, text if n in (0, 2) else unique_texts[n]) for n, text, *_ in corpus]
    assert rows(jaccard_dedup_df, "doc_id", "text") == expected


EXPECTED_EDGE_CASE_IDS = {
    "language_id": [None, 1, 2, 2],
    "line_dedup": [None, 1, 2, 2, 3, 4],
    "jaccard_join": [None, 1, 2, 3, 4],
    "source_mixing": [None, None, 1, 2, 2, 2, 2, 3, 3],
    "packing": [None, 1, 2, 2, 3, 4],
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_extra_columns_and_empty_input(spark, name, stage):
    edge_cases = [
        (1, generate_text(1, 50_000), "en", "long"),
        (2, generate_text(2, 9, "fr"), "fr", "a"),
    ]
    edge_cases += [
        (None, generate_text(3, 8), None, "a"),
        (3, "", None, "a"),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*edge_cases, edge_cases[1]])
    )
    result_df = stage(spark, docs_df, "")
    text_by_id = dict(row[:2] for row in edge_cases)
    expected = [(doc_id, text_by_id[doc_id]) for doc_id in EXPECTED_EDGE_CASE_IDS[name]]
    if name == "packing":
        assignments_df = result_df.filter("piece = 0").selectExpr(
            "doc_id", "batch_id IS NOT NULL"
        )
        assert rows(assignments_df) == [
            (doc_id, bool(text)) for doc_id, text in expected
        ]
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert rows(result_df, "doc_id", "text", "mix") == [
            (*row, "mine") for row in expected
        ]
    assert stage(spark, docs_df.limit(0), "").count() == 0


@pytest.mark.parametrize("learned", [["en"], ["en", "de"], ["en", "de", "fr", "es"]])
def test_language_id_rejects_unseen_languages(spark, learned):
    labelled_rows = [
        (n, generate_text(n, 80, lang), lang) for n, lang in enumerate(learned * 30)
    ]
    mixed_language_text = f"{generate_text(200, 90)} {generate_text(201, 10, 'xx')}"
    known_rows = [
        *labelled_rows,
        (200, mixed_language_text),
        (201, generate_text(202, 6)),
        (202, generate_text(203, 20_000)),
    ]
    unseen_languages = sorted({"es", "xx"} - set(learned))
    unseen_rows = [
        (n, generate_text(n, 60, lang))
        for n, lang in enumerate(unseen_languages * 10, 300)
    ]
    result_df = corpus_pipeline.identify_language(
        spark, make_documents_df(spark, known_rows + unseen_rows), ""
    )
    assert rows(result_df, "doc_id") == [row[:1] for row in known_rows]


def test_language_id_without_labels_keeps_texts_containing_letters(spark):
    docs_df = make_documents_df(spark, [(1, "word"), (2, "42"), (3, None)])
    assert rows(corpus_pipeline.identify_language(spark, docs_df, ""), "doc_id") == [
        (1,)
    ]
