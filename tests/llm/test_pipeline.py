"""The corpus stages in a row, on made-up documents with odd rows and columns."""

from __future__ import annotations

import corpus_pipeline

GERMAN, ENGLISH = "der die und das nicht ein wir sind hier", "the and of that is with they are here"


def test_all_stages_on_odd_rows(spark, tmp_path):
    def text(i, lang):
        return " ".join(f"{w}{chr(97 + i % 26)}" if k % 3 == i % 3 else w for k, w in enumerate(lang.split() * 6))

    rows = [(i, text(i, [GERMAN, ENGLISH][i % 2]), ["de", "en"][i % 2], f"s{i % 3}" if i % 7 else None, 0) for i in range(120)]
    # A made-up credential, an exact copy, a repeated row, and texts without words.
    rows += [(200, ENGLISH * 3 + ' password = "Tr0ub4dor&3" ' + GERMAN, "en", "s0", 0), (201, rows[5][1], "en", "s1", 0), rows[7]]
    rows += [(202, None, "en", "s9", 0), (203, "", None, "s9", 0), (None, ENGLISH * 9, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    clashing = ["host", "declared", "size", "copies", "row", "ids", "scores"]
    docs = docs.selectExpr("*", *[f"'{c} as it was' as {c}" for c in clashing])
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        seen[name] = docs.collect()
        same = clashing if name != "tokens" else [c for c in clashing if c != "ids"]
        assert seen[name] and all(r[c] == f"{c} as it was" for r in seen[name] for c in same)
    assert not {202, 203} & {r.doc_id for r in seen["language"]} and len(seen["language"]) == 124
    assert 201 not in {r.doc_id for r in seen["near_duplicates"]}
    assert not any("Tr0ub4dor" in r.text for r in seen["secrets"])
    assert all(r.ids for r in seen["tokens"]) and len(seen["tokens"]) == len(seen["mix"])


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
