import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

from ..conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_columns_and_pass_fewer_documents_on(spark, folder):
    root = data_dir(folder)
    docs = spark.read.parquet(root + "/documents.parquet")
    ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, step in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stage(step(spark, docs, root), "test-stage")
        kept = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert kept and kept <= ids, name
        assert docs.columns == (["doc_id", "token_ids", "n_tokens"] if name == "token ids" else list(corpus_pipeline.COLUMNS))
        ids = kept


def test_a_row_stored_twice_is_kept_once(spark):
    rows = [(i, t, "en", "made up", len(t)) for i, t in enumerate(["a b c d e f g", "h i j k l m n", "a b c d e f g"])]
    docs = spark.createDataFrame(rows + rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1]
