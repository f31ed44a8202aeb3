"""The stages of the corpus pipeline, each on what the stage before has kept."""

import corpus_pipeline


def test_stages_keep_documents_as_they_are(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "'mine' AS shard", "doc_id AS score")
    odd = docs.limit(2).selectExpr("doc_id + 1000000 AS doc_id", "IF(doc_id % 2 = 0, '', NULL) AS text",
                                   *[c for c in docs.columns if c not in ("doc_id", "text")])
    docs = docs.unionByName(odd)
    given = {r.doc_id: r for r in docs.collect()}
    *filters, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filters:
        before, kept = docs.count(), stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert 0.5 * before < len(rows) <= before, name
        assert all(r == given[r.doc_id] for r in rows), name
        docs = spark.createDataFrame(rows, docs.schema)
    assert not {r.doc_id for r in docs.collect()} & {r.doc_id for r in odd.collect()}      # no words: rejected
    ids = encode(spark, docs, folder).collect()
    assert len(ids) == docs.count() and all(r.exact and r.n_pieces == len(r.ids) for r in ids)
