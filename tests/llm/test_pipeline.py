"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from recallgap.llm import queries
from recallgap.session import run_concurrently
from tests.llm.corpus import (
    documents,
    replace_words,
    reference_token_ids,
    prose,
    unpack_token_ids,
    add_conflicting_columns,
)
from tests.support import sample_data_dir


def generate_fluent_text(seed: int, num_sentences: int) -> str:
    """Generate synthetic sentences that pass all quality heuristics."""
    words = iter(prose(seed, 4 * num_sentences))
    return " ".join(
        f"The {a} of {b} is {c} and {d}." for a, b, c, d in zip(*[words] * 4)
    )


def collect_stage_outputs(spark, docs) -> list[list]:
    """Run each stage independently on the same documents and collect its output rows."""
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    return run_concurrently(
        spark, [lambda run=run: run(spark, docs, "").collect() for run in stages]
    )


def test_each_stage_takes_effect(spark, tmp_path):
    data_dir = sample_data_dir("sf0.001")
    sample_df = queries.read_documents(spark, data_dir)
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    high_quality_df = sample_df.join(labels_df, "doc_id").where("quality = 1")
    words = high_quality_df.agg(F.max_by("text", "n_chars")).first()[0].split()
    unique_passage = words[200:0:-1]
    injected_texts = [
        None,
        "SALE!! " * 90,
        words,
        replace_words(words, 9),
        unique_passage + words[300:360],
        words[400:470],
    ]
    injected_df = documents(spark, list(enumerate(injected_texts, 1000))).withColumn(
        "n_chars", F.length("text")
    )
    docs = add_conflicting_columns(
        sample_df.unionByName(injected_df, allowMissingColumns=True)
    )
    expected_dtypes, retained_ids = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        assert docs.where(F.col("n_chars") != F.length("text")).isEmpty()
        texts = dict(docs.select("doc_id", "text").collect())
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        retained_ids.append(
            {row["doc_id"] - 1000 for row in docs.where("doc_id >= 1000").collect()}
        )

    assert retained_ids == [{2, 3, 4, 5}, {4, 5}, {4}, {4}]
    assert texts[1004].split() == unique_passage
    assert dict(docs.groupBy("doc_id").sum("length").collect()) == {
        doc_id: len(reference_token_ids(queries.BYTE_TOKENIZER, text)) + 1
        for doc_id, text in texts.items()
    }


def test_every_stage_handles_edge_case_rows(spark):
    text = generate_fluent_text(1, 20)
    long_text = generate_fluent_text(2, 5000)
    duplicates = [(doc_id, text) for doc_id in (3, 3, 4, None)]
    rows = [(0, None), (1, ""), (2, " \n"), *duplicates, (5, long_text)]
    docs = add_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", F.lit(None).cast("long"))
    )
    *cleaned_outputs, chunks = collect_stage_outputs(spark, docs)

    input_rows = docs.collect()
    assert all(row in input_rows for output in cleaned_outputs for row in output)
    quality_ids, near_dedup_ids, passage_dedup_ids = (
        sorted((row["doc_id"] for row in output), key=str) for output in cleaned_outputs
    )
    assert quality_ids == [3, 3, 4, 5, None]
    assert near_dedup_ids == passage_dedup_ids == [0, 1, 2, 3, 3, 5, None]
    lengths = [
        len(reference_token_ids(queries.BYTE_TOKENIZER, text)) + 1 for _, text in rows
    ]
    assert sum(chunk["length"] for chunk in chunks) == sum(lengths)


def test_every_stage_handles_empty_input(spark):
    assert collect_stage_outputs(
        spark, add_conflicting_columns(documents(spark, []))
    ) == [[], [], [], []]


def test_prepare_corpus_resumes_after_failure_and_outputs_token_ids(
    spark, tmp_path, monkeypatch, capsys
):
    texts = [generate_fluent_text(seed, 10) for seed in range(3)]
    dirs = [str(tmp_path), str(tmp_path / "out")]
    documents(spark, [*texts, texts[0], None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def crash(*_args):
        raise RuntimeError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="simulated"):
        patch.setattr(corpus_pipeline, "fill_sequences", crash)
        corpus_pipeline.prepare_corpus(spark, *dirs)
    failing_stages = [(name, crash) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    corpus_pipeline.main(dirs)
    assert (
        "quality_classifier: 4 rows\nminhash_near_dedup: 3 rows"
        in capsys.readouterr().out
    )

    token_ids_by_doc = {}
    for sequence in corpus_pipeline.prepare_corpus(spark, *dirs)["sequences"].collect():
        ids = unpack_token_ids(sequence["ids"])
        offsets = sequence["offsets"]
        for doc_id, start, end in zip(
            sequence["doc_ids"], offsets, [*offsets[1:], len(ids)]
        ):
            token_ids_by_doc[doc_id] = ids[start:end]
    assert token_ids_by_doc == {
        doc_id: [*reference_token_ids(queries.BYTE_TOKENIZER, text), queries.END_ID]
        for doc_id, text in enumerate(texts)
    }


def test_blank_corpus_produces_no_chunks(spark, tmp_path):
    documents(spark, [None, "", (None, " ")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and "sequence_id" in result.columns


def test_passage_dedup_handles_source_missing_words_adjacent_to_gap(spark):
    first, second = prose(1, 70), prose(2, 70)
    source = [*first[:-1], *prose(3, 5), *second[1:]]
    docs = documents(
        spark, [first, second, source, [*first, *prose(4, 3), *second, "end"]]
    )
    texts = dict(corpus_pipeline.cut_repeated_passages(spark, docs, "").collect())
    assert texts[3] == "end"
