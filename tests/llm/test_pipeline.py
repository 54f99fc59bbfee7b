"""End-to-end tests for the corpus pipeline. The credential in this file is fake."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from blocktime.llm.queries import read_documents
from blocktime.runtime import staged
from tests.builders import values
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, word_tokenizer):
    secret_template = generate_text(40, 3) + " password: {}"
    expected_texts = {
        1: generate_text(200, 1),
        4: LONG_TEXT,
        None: generate_text(50, 2),
        5: secret_template.format("[SECRET]"),
    }
    rows = [
        (doc_id, text, "en")
        for doc_id, text in (
            expected_texts | {5: secret_template.format("hunter2hunter2")}
        ).items()
    ]
    rows += [
        rows[0],
        (2, expected_texts[1], None),
        (3, f"{expected_texts[1]} and more", "en"),
        (0, None, "en"),
        (6, "", None),
        (7, "42"),
    ]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    actual = dict.fromkeys(expected_texts, b"")
    for doc_id, token_bytes in values(
        packed_df.orderBy("piece"), "doc_id", "token_bytes"
    ):
        actual[doc_id] += token_bytes
    encoded = {
        doc_id: [*word_tokenizer.encode(text).ids, 0]
        for doc_id, text in expected_texts.items()
    }
    assert actual == {
        doc_id: np.array(ids, "<u4").tobytes() for doc_id, ids in encoded.items()
    }


def test_filter_stages_preserve_schema_and_clean_documents(spark, corpus_dir):
    docs = read_documents(spark, corpus_dir)
    texts_by_stage = [dict(values(docs, "doc_id", "text"))]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = staged(stage(spark, docs, corpus_dir))
        assert result_df.dtypes == docs.dtypes
        docs = result_df
        texts_by_stage.append(dict(values(docs, "doc_id", "text")))
    original, language_filtered, deduplicated, redacted = texts_by_stage
    assert language_filtered == original
    assert (
        deduplicated.items() < original.items()
        and max(Counter(deduplicated.values()).values()) == 1
    )
    changed_ids = [
        doc_id for doc_id in deduplicated if redacted[doc_id] != deduplicated[doc_id]
    ]
    assert 0 < len(changed_ids) < len(deduplicated) / 10 and all(
        "[SECRET]" in redacted[doc_id] for doc_id in changed_ids
    )
    assert docs.filter("n_chars <> length(text)").isEmpty()


def test_empty_input_returns_no_sequences(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_cli_writes_shards_that_round_trip_every_document(
    spark, tmp_path, word_tokenizer
):
    texts = {doc_id: generate_text(30 * doc_id, doc_id) for doc_id in range(1, 21)}
    documents(spark, [(*row, "en") for row in texts.items()]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    corpus_pipeline.main(
        [str(tmp_path), str(tmp_path / "shards"), "--shards", "2"], spark
    )

    output_df = spark.read.parquet(str(tmp_path / "shards"))
    actual = []
    for doc_ids, offsets, token_bytes in values(
        output_df, "doc_ids", "offsets", "token_bytes"
    ):
        token_ids = np.frombuffer(token_bytes, "<u4")
        assert len(token_ids) <= 2048
        actual += zip(
            doc_ids, (piece.tolist() for piece in np.split(token_ids, offsets[1:]))
        )
    assert sorted(actual) == [
        (doc_id, [*word_tokenizer.encode(text).ids, 0])
        for doc_id, text in texts.items()
    ]
    assert set(values(output_df, "shard")) == {0, 1}


@pytest.mark.parametrize(
    ("output", "shards", "complaint"),
    [("", "2", "already exists"), ("new", "0", "between 1")],
)
def test_cli_rejects_invalid_arguments_before_reading_input(
    spark, tmp_path, capsys, output, shards, complaint
):
    with pytest.raises(SystemExit):
        corpus_pipeline.main(
            [str(tmp_path / "absent"), str(tmp_path / output), "--shards", shards],
            spark,
        )
    assert complaint in capsys.readouterr().err
