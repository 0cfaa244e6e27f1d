"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import documents, edge_case_rows, random_prose, count_by

LABEL_SCHEMA = "doc_id long, toxic int"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # "blorg" is a synthetic placeholder for an insult.
    toxic_rows = [
        (100 + n, f"{random_prose(100 + n, 30)} blorg", "a") for n in range(30)
    ]
    clean_rows = [(200 + n, random_prose(200 + n, 30), "b") for n in range(120)]
    rows = (
        edge_case_rows() + toxic_rows + clean_rows + [(400, random_prose(200, 31), "b")]
    )
    labels = [
        (row[0], int(row in toxic_rows)) for row in (toxic_rows + clean_rows)[::2]
    ] + [(None, None)]
    spark.createDataFrame(labels, LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs_df = input_df = documents(spark, rows, clashing=True)
    id_counts = [Counter(row[0] for row in rows)]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    assert set(id_counts[0] - id_counts[1]) == {row[0] for row in toxic_rows}
    assert id_counts[1] - id_counts[2] == Counter([1, 4, 4])
    assert id_counts[2] - id_counts[3] == Counter([400])
    assert (
        set(id_counts[4]) <= set(id_counts[3])
        and id_counts[4].total() > id_counts[3].total()
    )
    assert id_counts[5] == id_counts[4] and docs_df.filter("NOT lossless").isEmpty()


def test_small_corpus_keeps_clean_documents_and_drops_most_toxic_ones(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    retained_df = labels_df.join(
        corpus_pipeline.remove_toxic(spark, docs_df, data_dir), "doc_id"
    )
    before = count_by(labels_df, "toxic")
    after = count_by(retained_df, "toxic")
    assert after[0,] >= 0.99 * before[0,] and after[1,] <= 0.25 * before[1,]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    result_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "ids", "n_tokens", "lossless"]
        and result_df.isEmpty()
    )
