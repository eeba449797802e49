import re
from pathlib import Path

import pytest

import corpus_pipeline
from keystride.llm.staging import stage
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, documents, generate_text
from tests.support import assert_rows_equal, create_df, get_query_plan

PASSAGE = generate_text(30, 50)
# One synthetic document for each filtering stage to remove.
TOXIC = Doc(100, f"{generate_text(80, 51)}. You are an idiot.")
NEAR_COPY = Doc(101, generate_text(60_001, 4))
LEAKED = Doc(102, f"{generate_text(80, 52)} {PASSAGE}")


def write_corpus(spark, output_dir: Path, rows) -> str:
    documents(spark, rows).write.parquet(str(output_dir / "documents.parquet"))
    create_df(spark, [(100, 1), (12, 0)], "doc_id long, toxic int").write.parquet(
        str(output_dir / "labels.parquet")
    )
    create_df(spark, [(1, PASSAGE)], "item_id long, text string").write.parquet(
        str(output_dir / "benchmark.parquet")
    )
    return str(output_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, [*EDGE_CASE_DOCS, TOXIC, NEAR_COPY, LEAKED]
    )
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_by_stage = {"input": [row.doc_id for row in docs.collect()]}
    dropped_ids = {}
    for name, transform in corpus_pipeline.STAGES:
        previous_ids, docs = list(ids_by_stage.values())[-1], stage(
            transform(spark, docs, data_dir)
        )
        ids_by_stage[name] = [row.doc_id for row in docs.select("doc_id").collect()]
        dropped_ids[name] = set(previous_ids) - set(ids_by_stage[name])
        assert name == "sharding" or docs.dtypes == input_df.dtypes

    assert (
        dropped_ids["toxicity"],
        dropped_ids["near_dedup"],
        dropped_ids["decontamination"],
    ) == ({100}, {101, 11, 2**63 - 1}, {102})
    assert ids_by_stage["mixing"].count(12) == 3 and sorted(
        map(str, ids_by_stage["mixing"])
    ) == sorted(map(str, ids_by_stage["sharding"]))
    assert docs.select("shard", "slot").distinct().count() == docs.count()


@pytest.mark.parametrize("name", ["near_dedup", "mixing", "sharding"])
def test_stage_shuffles_text_once(spark, without_broadcasts, name):
    docs = stage(documents(spark, [(i, generate_text(9, i)) for i in range(3)]))
    plan = get_query_plan(dict(corpus_pipeline.STAGES)[name](spark, docs, "unused"))
    # Text can be shuffled inside the row struct, in the first() aggregation buffer, or as a plain column.
    assert len(re.findall(r"\) Exchange\nInput .*(row|first|text)#", plan)) == 1


def test_empty_corpus_produces_no_shards(spark, tmp_path, production_settings):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, caplog
):
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*[Doc(i, generate_text(20, i)) for i in range(3)], TOXIC, LEAKED],
    )
    argv = [data_dir, str(tmp_path / "shards"), "--work-dir", str(tmp_path / "work")]
    first_stage, (second_stage_name, _), *_ = stages = corpus_pipeline.STAGES

    def fail_while_writing(spark, docs, sf_dir):
        return docs.selectExpr(
            "if(doc_id = 2, raise_error('power cut'), doc_id) AS doc_id"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, (second_stage_name, fail_while_writing)],
    )
    with pytest.raises(Exception, match="power cut"):
        corpus_pipeline.main(argv, spark)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(first_stage[0], lambda *_: pytest.fail("run twice")), *stages[1:]],
    )
    corpus_pipeline.main(argv, spark)
    assert_rows_equal(
        spark.read.parquet(argv[1]).select("doc_id", "text"),
        [(i, generate_text(20, i)) for i in range(3)],
    )
    assert (
        "4 rows after toxicity" in caplog.text
        and "3 rows after sharding" in caplog.text
    )
