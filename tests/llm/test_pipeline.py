"""Tests that the corpus pipeline's packed sequences reflect the output of every stage."""

import corpus_pipeline
from binwright.llm.queries import BYTE_TOKENIZER
from tests.llm.corpus import documents, ids_to_bytes, reference_encode, make_random_text
from tests.llm.test_language import ALPHABETS, make_labelled_rows
from tests.support import group_values_by_key, collect_dicts, collect_sorted_tuples

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows: list[tuple]):
    return documents(
        spark, [(*row, "made up", len(row[1] or "")) for row in rows], SCHEMA
    )


def make_corpus_with_defects() -> tuple[list[tuple], dict[int, str]]:
    """Return rows with injected defects and the texts expected in the packed output, keyed by doc_id."""
    footer = make_random_text(500, 12, ALPHABETS["aa"])
    clean_rows = [
        (doc_id, text, lang)
        for doc_id, (_, text, lang) in enumerate(make_labelled_rows())
    ]
    clean_rows.append((100, make_random_text(501, 3000, ALPHABETS["bb"]), None))
    rows_with_footer = [
        (doc_id, f"{text}\n{footer}", lang) for doc_id, text, lang in clean_rows[:6]
    ]
    invalid_rows = [(200, None, "aa"), (201, "12 34 56", "aa"), (202, "", None)]
    duplicate_rows = [
        clean_rows[10],
        (300, clean_rows[11][1], "aa"),
        (301, f"{clean_rows[12][1]} lake", "aa"),
        (302, clean_rows[0][1], "aa"),
    ]
    expected = {doc_id: text for doc_id, text, _ in [*clean_rows, rows_with_footer[5]]}
    return rows_with_footer + clean_rows[6:] + invalid_rows + duplicate_rows, expected


def test_cleaning_stages_preserve_schema(spark):
    rows, expected = make_corpus_with_defects()
    docs_df, counts = table(spark, rows), []
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        cleaned_df = apply_stage(spark, docs_df, "unused")
        assert cleaned_df.dtypes == docs_df.dtypes
        docs_df = spark.createDataFrame(cleaned_df.toArrow())
        counts.append(docs_df.count())
    assert counts == [105, 105, 101]
    actual = collect_sorted_tuples(
        docs_df.select("doc_id", "text", "n_chars", "score", "n_lines")
    )
    assert actual == [
        (doc_id, text, len(text), "extra", "extra")
        for doc_id, text in sorted(expected.items())
    ]


def test_packed_sequences_match_cleaned_texts(spark, tmp_path):
    rows, expected = make_corpus_with_defects()
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    segments = sorted(
        collect_dicts(corpus_pipeline.run(spark, str(tmp_path))),
        key=lambda row: row["piece"],
    )
    actual = {
        doc_id: b"".join(ids)
        for doc_id, ids in group_values_by_key(segments, "doc_id", "ids").items()
    }
    assert actual == {
        doc_id: ids_to_bytes([*reference_encode(BYTE_TOKENIZER, text), 2])
        for doc_id, text in expected.items()
    }
    assert (
        max(map(sum, group_values_by_key(segments, "sequence_id", "length").values()))
        == 1024
    )


def test_handles_empty_and_unlabelled_tables(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark, table(spark, [(1, "a", None), (2, "3", None)]), "unused"
    )
    assert collect_sorted_tuples(filtered_df.select("doc_id")) == [(1,)]
