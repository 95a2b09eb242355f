import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_df,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_substrings import reference_dedup_substrings

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "new_run_folder", lambda *_: str(tmp_path))
    encoded = corpus_pipeline.run(spark, sample_dir).collect()
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    tables = [
        pq.read_table(tmp_path / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(list(rows[0]) == list(documents[0]) for rows in tables)
    non_toxic, deduped, trimmed, mixed = (
        [(row["doc_id"], row["text"]) for row in rows] for rows in tables
    )

    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    retention_rate = labels.doc_id.isin(dict(non_toxic)).groupby(labels.toxic).mean()
    assert retention_rate[0] >= 0.98 and retention_rate[1] <= 0.25
    assert set(deduped) < set(non_toxic) and len(
        {reference_fingerprint(text) for _, text in deduped}
    ) == len(deduped)
    assert {doc_id: split_words(text) for doc_id, text in trimmed} == {
        row[0]: row[3] for row in reference_dedup_substrings(deduped, 50)
    }
    assert set(trimmed) != set(deduped) and all(
        row["n_chars"] == len(row["text"]) for row in tables[2]
    )
    assert set(mixed) <= set(trimmed) and max(Counter(mixed).values()) == 2
    assert (
        1.45
        < sum(len(split_words(text)) for _, text in mixed)
        / sum(len(split_words(text)) for _, text in trimmed)
        < 1.55
    )
    assert sorted((row.doc_id, row.decoded) for row in encoded) == sorted(mixed)


@pytest.mark.parametrize(
    "rows",
    [[*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")], []],
    ids=["odd", "empty"],
)
def test_all_stages_handle_edge_cases_and_conflicting_columns(spark, sample_dir, rows):
    documents = input_df = with_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA)
    )
    for _, stage in corpus_pipeline.STAGES:
        assert documents.dtypes == input_df.dtypes
        documents = spark.createDataFrame(stage(spark, documents, sample_dir).toArrow())
    assert {(row.doc_id, row.decoded) for row in documents.collect()} == {
        (doc_id, text.replace("▁", " ")) for doc_id, text in rows if split_words(text)
    }


def test_toxicity_stage_learns_rare_insults_from_large_training_set(spark, tmp_path):
    # Each synthetic insult is one Chinese character that appears in only three texts of the training split.
    ids = [n for n in range(75_000) if zlib.crc32(str(n).encode()) % 5]
    insults = [chr(0x4E00 + n) for n in range(100)]
    words = insults * 3 + ["kalo"] * (len(ids) - 300)
    texts = [f"{n % 997} {word} {n % 991}" for n, word in zip(ids, words)]
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), tmp_path / "documents.parquet"
    )
    labels = {"doc_id": ids, "toxic": [int(word != "kalo") for word in words]}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    unseen_df = make_df(
        spark, [(n, f"10 {word} 10") for n, word in enumerate(["kalo", *insults])]
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.filter_toxicity(
            spark, unseen_df, str(tmp_path)
        ).collect()
    ] == [0]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def filter_even_ids(spark, docs, data_dir):
        started_stages.append("even")
        return docs.where("doc_id % 2 = 0")

    def fail_once(spark, docs, data_dir):
        started_stages.append("small")
        return docs.where(
            "doc_id < 4"
            if started_stages.count("small") > 1
            else "raise_error(text) IS NULL"
        )

    started_stages = []
    input_dir = str(tmp_path)
    output_dir = tmp_path / "corpus"
    make_df(spark, [(n, "stopped") for n in range(6)], DOCUMENT_SCHEMA).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", filter_even_ids), ("small", fail_once)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.prepare_corpus(spark, input_dir, str(output_dir))
    # Simulate the partial file left behind when an application crashes mid-write.
    (output_dir / "small").mkdir(exist_ok=True)
    (output_dir / "small" / "part-0.parquet").write_text("cut off")

    stage_dirs = corpus_pipeline.prepare_corpus(spark, input_dir, str(output_dir))
    assert (
        corpus_pipeline.prepare_corpus(spark, input_dir, str(output_dir)) == stage_dirs
    )
    assert (
        started_stages == ["even", "small", "small"]
        and (output_dir / "small" / "part-0.parquet").exists()
    )
    assert sorted(pq.read_table(stage_dirs["small"])["doc_id"].to_pylist()) == [0, 2]
