import corpus_pipeline
from newsriver.sources.tables import read_table


def test_each_stage_keeps_the_columns_and_most_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    columns, n = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), name)
        assert docs.dtypes == columns, name
        assert 0.6 * n < docs.count() <= n, name
        n = docs.count()
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert 0.6 * n < mixed.count() < 1.6 * n


def test_odd_documents_pass_all_stages(spark, sf001):
    rows = [(1, None, "en", "a", None, 1), (2, "", None, None, 0, 2), (None, "some words", "en", "a", 10, 3), (4, "w " * 20_000, "en", "b", None, 4), (4, "again", "en", "b", 5, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copy int")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), name)
        assert docs.count() == len(rows), name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf001).columns[-2:] == ["copy", "copy_"]
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf001).count() == 0, name
