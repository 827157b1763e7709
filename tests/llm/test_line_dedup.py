"""Test winnowing-based line deduplication against a brute-force sliding-window search."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from claimspan.llm.line_dedup import ShortRunRule, remove_repeated_lines
from claimspan.llm.queries import DEDUPLICATED_LINES_SQL, SHORT_RUNS, deduplicate_lines
from claimspan.llm.tables import DOCUMENTS
from tests.llm.support import (
    make_documents_df,
    generate_text,
    run_duckdb_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows, get_sample_data_dir


def brute_force_line_dedup(corpus: list[tuple], min_run: int) -> list[tuple]:
    seen, deduped_rows = set(), []
    for doc_id, text in sorted(corpus):
        lines, deleted_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices) - min_run + 1):
            window_indices = nonblank_indices[start : start + min_run]
            window = tuple(lines[i].strip() for i in window_indices)
            if window in seen:
                deleted_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        deduped_rows.append(
            (
                doc_id,
                "\n".join(
                    line for i, line in enumerate(lines) if i not in deleted_indices
                ),
            )
        )
    return deduped_rows


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_removes_all_duplicate_runs_when_every_line_is_frequent(
    spark, many_partitions, min_run
):
    rng = random.Random(min_run)
    lines = ["a", "b", "c", " c\r", "d", ""]
    corpus = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(25)))) for n in range(80)
    ]
    deduped_df = remove_repeated_lines(make_documents_df(spark, corpus), min_run)
    assert rows(deduped_df, "doc_id", "text") == brute_force_line_dedup(corpus, min_run)


def test_extends_matches_in_both_directions_and_keeps_short_runs(spark):
    corpus = [(1, "a\nb\nc\nd\ne"), (2, "x\na\nb\n\nc\nd\ne\ny\na\nb"), (3, "d\ne\nx")]
    assert rows(
        remove_repeated_lines(make_documents_df(spark, corpus)), "text", "removed_runs"
    ) == [
        ("a\nb\nc\nd\ne", []),
        ("d\ne\nx", []),
        ("x\ny\na\nb", [(1, 6)]),
    ]


@pytest.mark.parametrize("short_runs", [None, SHORT_RUNS])
def test_handles_edge_case_rows_long_texts_and_conflicting_columns(spark, short_runs):
    long_text = "\n".join(f"line {i}" for i in range(100_000))
    corpus = [
        (None, "a\nb\nc"),
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "a\nb\nc"),
        (3, None),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*corpus, (5, long_text), (6, f"{long_text}\nend")])
    )
    deduped_df = remove_repeated_lines(docs_df, short_runs=short_runs)
    assert deduped_df.columns == docs_df.columns
    expected = [*corpus[:3], (2, ""), (3, None), (4, ""), (5, long_text), (6, "end")]
    assert rows(deduped_df, "doc_id", "text", "lines") == [
        (*row, "mine") for row in expected
    ]
    assert rows(remove_repeated_lines(docs_df.limit(0))) == []


def test_job_removes_short_duplicate_runs_by_word_count_frequency_or_full_text_match(
    spark, tmp_path
):
    long_line = generate_text(1, 50)
    below_threshold_line = generate_text(2, 49)
    line_pair = f"{generate_text(3, 25)}\n\n{generate_text(4, 25)}"
    first_text = (
        f"{long_line}\na\n{below_threshold_line}\nb\n{line_pair}\nc\nNotice\nd\nThanks"
    )
    cases = [
        (0, first_text, first_text),
        (1, f"e\n {long_line}\nf", "e\nf"),
        (2, f"{long_line}\ng", "g"),
        (3, f"h\n{line_pair}", "h"),
        (4, f"{below_threshold_line}\ni", f"{below_threshold_line}\ni"),
        (5, "Short text", "Short text"),
        (6, "Short text", ""),
        (7, None, None),
        (8, " \n", " \n"),
        (None, long_line, long_line),
        *((n, f"{n}\nNotice", f"{n}") for n in range(10, 19)),
        *((n, f"{n}\nThanks", f"{n}\nThanks") for n in [*range(20, 28), 27]),
    ]
    docs_df = make_documents_df(spark, [case[:2] for case in cases])
    docs_df.write.parquet(str(tmp_path / DOCUMENTS.file_name))
    actual = rows(deduplicate_lines(spark, str(tmp_path)), "doc_id", "text")
    assert Counter(actual) == Counter(
        (doc_id, expected_text) for doc_id, _, expected_text in cases
    )


@pytest.mark.parametrize("min_run", [1, 4])
def test_short_run_removal_matches_brute_force(spark, many_partitions, min_run):
    rng = random.Random(min_run)
    rule = ShortRunRule(min_words=7, min_documents=11)
    line_pool = ["", "", *(generate_text(n, 1 + n % 7) for n in range(40))]
    corpus = {n: rng.choices(line_pool, k=rng.randrange(10)) for n in range(100)}
    occurrences_by_content = defaultdict(list)
    deleted_lines = set()
    for doc_id, lines in corpus.items():
        nonblank_indices = [i for i, line in enumerate(lines) if line]
        for start, end in combinations(range(len(nonblank_indices) + 1), 2):
            run = nonblank_indices[start:end]
            occurrences_by_content[tuple(lines[i] for i in run)].append(
                (doc_id, run, run == nonblank_indices)
            )
    for content, occurrences in occurrences_by_content.items():
        is_long = (
            len(content) >= min_run or len(" ".join(content).split()) >= rule.min_words
        )
        is_frequent = (
            len({occurrence[0] for occurrence in occurrences}) >= rule.min_documents
        )
        for doc_id, run, is_full_text in occurrences[1:]:
            if len(run) <= min_run and (is_long or is_frequent or is_full_text):
                deleted_lines.update((doc_id, i) for i in range(run[0], run[-1] + 1))
    docs_df = make_documents_df(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in corpus.items()]
    )
    assert rows(
        remove_repeated_lines(docs_df, min_run, short_runs=rule), "doc_id", "text"
    ) == [
        (
            doc_id,
            "\n".join(
                line for i, line in enumerate(lines) if (doc_id, i) not in deleted_lines
            ),
        )
        for doc_id, lines in corpus.items()
    ]


def test_job_matches_reference_sql_and_uses_no_python_udfs(spark, capsys):
    source = get_sample_data_dir("sf0.01")
    result_df = deduplicate_lines(spark, source)
    assert_same_rows(
        result_df.toArrow(), run_duckdb_sql(source, DEDUPLICATED_LINES_SQL)
    )
    result_df.explain()
    assert "Python" not in capsys.readouterr().out
