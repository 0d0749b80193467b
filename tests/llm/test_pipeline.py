import corpus_pipeline
from hearth.llm.corpus import documents


def test_stages_keep_the_columns_of_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = whole = documents(spark, folder)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder).cache()
        assert left.columns == whole.columns and 0 < left.count() <= docs.count(), name
        docs = left
    packed = corpus_pipeline.packing(spark, docs, folder)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}
