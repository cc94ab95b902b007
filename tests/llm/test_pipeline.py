import corpus_pipeline
from goalcast.llm.corpus import read_corpus
from goalcast.sources.scratch import materialize
from tests.llm.corpora import edge_case_documents, with_clashing_columns, write_corpus
from tests.support import data_dir, read_rows


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    sample_rows = [
        tuple(row.values()) for row in read_rows(data_dir("sf0.001"), "documents")
    ]
    benchmark_rows = [
        tuple(row.values()) for row in read_rows(data_dir("sf0.001"), "benchmark")
    ]
    english_words = [
        word
        for _, text, lang, *_ in sample_rows
        if lang == "en"
        for word in text.split()
        if word.isalpha()
    ]
    clean_text, contaminated_prefix, pii_prefix = (
        " ".join(english_words[start::50][:200]) for start in range(3)
    )
    # These documents and the email address are synthetic test data.
    injected_rows = [
        (1_000, clean_text),
        (1_000, clean_text),
        (1_001, f"{clean_text} more"),
        (1_002, f"{contaminated_prefix} {benchmark_rows[0][1]}"),
        (1_003, f"{pii_prefix} made.up@example.com"),
        (1_004, "12 34"),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=sample_rows + injected_rows + edge_case_documents(),
        benchmark=benchmark_rows,
    )
    docs = with_clashing_columns(read_corpus(spark, corpus_dir))
    rows_by_stage = {}
    input_columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, corpus_dir))
        rows_by_stage[name] = docs.filter("doc_id >= 1000").orderBy("doc_id").collect()
    assert {
        name: [row.doc_id for row in rows] for name, rows in rows_by_stage.items()
    } == {
        "language_id": [1_000, 1_000, 1_001, 1_002, 1_003],
        "near_duplicates": [1_000, 1_002, 1_003],
        "decontamination": [1_000, 1_003],
        "personal_data": [1_000, 1_003],
        "packing": [1_000, 1_003],
    }
    expected = [(text, len(text)) for text in (clean_text, f"{pii_prefix} [EMAIL]")]
    assert [
        (row.text, row.n_chars) for row in rows_by_stage["personal_data"]
    ] == expected


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, documents=[], benchmark=[])
        ).collect()
        == []
    )
