"""End-to-end pipeline tests. The corpus, including the credential in it, is synthetic."""

import corpus_pipeline
from platesift.llm.cluster import stored
from tests.llm.support import sorted_rows, documents, edited, generate_text

BENCHMARK_TEXT = generate_text(0, 30)


def write_corpus(spark, corpus_dir, rows):
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_TEXT), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, library, tmp_path):
    base_text = generate_text(1, 200)
    texts = {
        1: f"{base_text} you idiot",
        2: base_text,
        3: edited(base_text, 0, 2),
        4: f"{generate_text(2, 99)} {BENCHMARK_TEXT}",
        5: "the password=madeupvalue stays out",
        6: None,
        7: "",
        8: generate_text(3, 30_000),
        None: "no id",
    }
    corpus_dir = write_corpus(spark, tmp_path, [*texts.items(), (2, base_text)])
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_columns = []
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES:
        input_columns.append(docs_df.columns)
        input_df = docs_df
        docs_df = stored(stage(spark, docs_df, corpus_dir))
        dropped_ids.append(
            sorted_rows(input_df.select("doc_id").exceptAll(docs_df.select("doc_id")))
        )

    assert dropped_ids == [[(1,)], [(2,), (3,)], [(4,)], [], []]
    assert input_columns == [input_columns[0]] * 5
    texts[5] = "the [REDACTED] stays out"
    expected_tokens = {n: library.encode(texts[n] or "") for n in (2, 5, 6, 7, 8, None)}
    assert sorted_rows(docs_df) == sorted_rows(
        (n, len(ids), ids) for n, ids in expected_tokens.items()
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
