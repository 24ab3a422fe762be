import json

from newsriver.plans import feeds, retrieval
from newsriver.session import work_path


def test_each_accepted_upload_becomes_an_envelope(spark, sf001):
    landing = work_path(spark, "test_uploads")
    accepted = feeds.accept_uploads(spark, sf001, landing + "_rejected", landing).collect()
    envelopes = [json.loads(r.value) for r in spark.read.text(landing).collect()]
    assert sorted(e["articles"]["title"] for e in envelopes) == sorted(r.title for r in accepted)


def test_vector_cells_are_built_once(spark, sf001, monkeypatch):
    first = retrieval.build_vector_cells(spark, sf001).count()
    monkeypatch.setattr(retrieval.R, "build_cells", None)
    assert retrieval.build_vector_cells(spark, sf001).count() == first > 0
    try:
        retrieval._cells(spark, sf001, encoder="another")
    except ValueError as error:
        assert "another" in str(error)
    else:
        raise AssertionError("cells of another encoder were accepted")
