"""Each pipeline stage on the rows that the one before it kept; all texts are made up for this test."""

import hashlib

import corpus_pipeline as P
from tests.llm.test_texts import needs_tokenizers, words

FOOTER = "Subscribe to our letter and read a new story every week"


@needs_tokenizers
def test_every_stage_drops_what_it_should_and_nothing_else(spark, tmp_path):
    item = words(100, 25)
    texts = {i: words(i, 80) + (f"\n{FOOTER}" if i < 14 else "") for i in range(30)}
    texts |= {30: None, 31: "", 32: "too short", 33: "the same five words again " * 30,
              34: texts[1], 35: f"{words(35, 40)} {item} {words(36, 40)}"}
    rows = [(i, text, "en", f"site{i}", None if text is None else len(text)) for i, text in texts.items()]
    docs = spark.createDataFrame([*rows, rows[2]], "doc_id bigint, text string, lang string, source string, n_chars int")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = {}
    for name, stage in P.STAGES:
        columns = docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert name == "tokens" or docs.columns == columns
        kept[name] = docs.collect()
    ids = {name: sorted(r.doc_id for r in found) for name, found in kept.items()}
    clean = sorted([*range(30), 2])
    assert ids["quality_rules"] == ids["boilerplate_lines"] == [*clean, 34, 35]
    assert ids["near_duplicates"] == [*clean, 35]
    assert ids["decontamination"] == ids["tokens"] == clean
    assert all(FOOTER not in r.text and r.n_chars == len(r.text) for r in kept["boilerplate_lines"])
    assert ({(r.doc_id, hashlib.sha256(r.text.encode()).hexdigest()) for r in kept["decontamination"]}
            == {(r.doc_id, r.decoded_sha256) for r in kept["tokens"]})
