"""End-to-end tests of the corpus pipeline. The texts and the credential are synthetic."""

import random
from collections import Counter

import numpy as np

import corpus_pipeline
from tests.llm.corpus import row_multiset, documents, random_text

RNG = random.Random(24)
CLEAN = {k: random_text(RNG, RNG.randint(30, 200)) for k in range(120)} | {
    120: random_text(RNG, 30_000)
}
ITEM = random_text(RNG, 25)
PASSAGE = random_text(RNG, 60)
CLEAN |= {k: f"{random_text(RNG, 70)} {PASSAGE}" for k in range(121, 126)} | {
    None: random_text(RNG, 50)
}
SECRET_TEMPLATE = random_text(RNG, 80) + ' api_key = "{}" ' + random_text(RNG, 5)
REJECTED = {
    200: None,
    201: "",
    202: "12 34 ?!",
    203: random_text(RNG, 80, "tho wa ny pre est zux"),
}
DUPLICATES = {210: CLEAN[0], 211: CLEAN[1].upper(), 212: f"{CLEAN[120]} one more"}
CONTAMINATED = {
    220: f"{random_text(RNG, 90)} {' '.join(ITEM.split()[5:15])} {random_text(RNG, 9)}"
}


def table(spark, texts):
    rows = [
        (k, text, "aa" if k and k < 100 else None, None, text and len(text) or 0)
        for k, text in texts
    ]
    return documents(spark, rows, "lang string, source string, n_chars bigint")


def run_and_capture_stages(spark, monkeypatch, input_dir, texts):
    """Run the pipeline and return each stage's input DataFrame and the final output."""
    stage_inputs = []

    def capture_input(stage_fn):
        return lambda spark, docs, sf_dir: stage_inputs.append(docs) or stage_fn(
            spark, docs, sf_dir
        )

    stages = [
        (name, capture_input(stage_fn)) for name, stage_fn in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    table(spark, texts).write.parquet(f"{input_dir}/documents.parquet")
    items = spark.createDataFrame([(1, ITEM)], "item_id bigint, text string")
    items.write.parquet(f"{input_dir}/benchmark.parquet")
    return stage_inputs, corpus_pipeline.run(spark, str(input_dir))


def test_each_stage_affects_only_its_target_documents(
    spark, monkeypatch, tmp_path, library_ids
):
    retained_texts = CLEAN | {230: SECRET_TEMPLATE.format("M4deUpF0rTests")}
    duplicate_rows = [(7, CLEAN[7])]
    expected = [
        [
            *(retained_texts | CONTAMINATED | DUPLICATES | REJECTED).items(),
            *duplicate_rows,
        ],
        [*(retained_texts | CONTAMINATED | DUPLICATES).items(), *duplicate_rows],
        (retained_texts | CONTAMINATED).items(),
        retained_texts.items(),
        (retained_texts | {230: SECRET_TEMPLATE.format("<SECRET>")}).items(),
    ]
    stage_inputs, pieces = run_and_capture_stages(
        spark, monkeypatch, tmp_path, expected[0]
    )
    for docs, texts in zip(stage_inputs, expected, strict=True):
        assert docs.dtypes == stage_inputs[0].dtypes
        assert row_multiset(docs.collect()) == row_multiset(
            table(spark, texts).collect()
        )

    packed_tokens = Counter()
    for piece in pieces.collect():
        indexed_tokens = enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
        packed_tokens.update((piece.doc_id, *token) for token in indexed_tokens)
    expected_tokens = (
        (k, *token)
        for k, text in expected[-1]
        for token in enumerate([*library_ids(text), 1])
    )
    assert packed_tokens == Counter(expected_tokens)


def test_empty_corpus_runs_all_stages_and_returns_no_rows(spark, monkeypatch, tmp_path):
    stage_inputs, pieces = run_and_capture_stages(spark, monkeypatch, tmp_path, [])
    assert len(stage_inputs) == 5 and pieces.isEmpty()
