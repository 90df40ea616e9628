import os

from made_up import plain_words
import corpus_pipeline


def test_stages_work_on_what_the_last_one_kept(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    docs, counts = documents, [documents.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), documents.schema)
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and 0 < counts[-1] < counts[0]
    toxic = spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1")
    assert docs.join(toxic, "doc_id").count() == 0
    corpus = corpus_pipeline.run(spark, folder)
    assert corpus.columns == [*documents.columns, "shard", "slot"]
    ids = {r.doc_id for r in corpus.collect()}
    assert ids <= {r.doc_id for r in docs.collect()} and len(ids) > 0.5 * counts[-1]
    assert all(plain_words(r.text) for r in corpus.collect())
