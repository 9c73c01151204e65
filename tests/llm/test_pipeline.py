"""Test the corpus pipeline end to end on a synthetic corpus with one case per stage."""

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from smeltery.llm.inputs import (
    SENTENCEPIECE_MODEL_FILE,
    read_corpus_table,
    get_tokenizer_path,
)
from smeltery.runtime.literals import create_literal_df
from smeltery.runtime.scratch import materialize
from tests.llm.corpus import documents, make_edge_case_documents, generate_text


def write_pipeline_inputs(spark, folder, docs=(), labels=(), items=()) -> str:
    tables = {
        "documents": documents(spark, docs),
        "labels": create_literal_df(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": create_literal_df(spark, items, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_produces_expected_output(spark, tmp_path):
    good = {
        n: generate_text(n, 100 + 3 * n).replace(" the ", " the\n", n % 4)
        for n in range(60)
    }
    junk = {
        n: generate_text(n, 3 * n - 80).replace(" ", "### ") for n in range(60, 120)
    }
    boilerplate = generate_text(200, 15)
    benchmark_item = generate_text(201, 30)
    cases = {
        200: f"{boilerplate}\n{generate_text(202, 100)}",
        201: f"{boilerplate}s\n{generate_text(203, 100)}",
        202: good[0],
        203: f"{good[4]} and then some",
        204: f"{generate_text(204, 80)} {benchmark_item} {generate_text(205, 80)}",
    }
    rows = [*good.items(), *junk.items(), *cases.items(), *make_edge_case_documents()]
    labels = [(n, int(n in good), 0) for n in range(120)]
    folder = write_pipeline_inputs(spark, tmp_path, rows, labels, [(1, benchmark_item)])

    docs = read_corpus_table(spark, folder)
    input_dtypes = docs.dtypes
    remaining_ids = {*good, *junk, *cases, 9001, 9002}
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        dropped_ids[name] = remaining_ids - {row.doc_id for row in docs.collect()}
        remaining_ids -= dropped_ids[name]
    assert dropped_ids == {
        "quality_classifier": {*junk, 9001, 9002},
        "line_dedup": {202},
        "near_dedup": {203},
        "decontamination": {204},
    }
    assert docs.filter("n_chars != length(text)").isEmpty()

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    row = encoded_df.filter("doc_id = 201").first()
    reference = SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    assert row.text == generate_text(203, 100) and row.ids == reference.encode(
        row.text, add_eos=True
    )
    assert encoded_df.count() == docs.count()


def test_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_pipeline_inputs(spark, tmp_path))
    assert result.columns == ["doc_id", "n_tokens", "ids", "text"] and result.isEmpty()
