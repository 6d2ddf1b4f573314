"""Large ids stay exact beside nulls, in every operator that reads texts in Python."""

import pytest

from quarry.llm import language_id, periodic_runs, personal_data, quality, simhash_dedup
from quarry.llm.decontamination import find_leaks
from tests.llm.corpus import documents, prose

BIG = 2**60 + 1


@pytest.fixture
def docs(spark):
    return documents(spark, [(BIG, prose(1, 60)), (None, prose(2, 60)), (BIG + 1, prose(1, 60))]).coalesce(1)


def test_ids(spark, docs):
    labels = spark.createDataFrame([(BIG, 1)], "doc_id long, quality int")
    results = {
        "language": language_id.identify(docs, language_id.learn_profiles(docs)),
        "prints": simhash_dedup.near_groups(docs),
        "quality": quality.score_quality(docs, labels),
        "runs": periodic_runs.repeated_stretches(docs),
        "personal data": personal_data.personal_data(docs),
    }
    for name, df in results.items():
        assert {r.doc_id for r in df.collect()} == {BIG, None, BIG + 1}, name


def test_leaks_and_kept_rows(spark, docs):
    benchmark = spark.createDataFrame([(BIG, prose(1, 60)), (None, prose(2, 60))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(BIG, BIG), (BIG + 1, BIG), (None, None)}
    table = docs.selectExpr("doc_id", "text", "'en' lang", "source", "doc_id n_chars")
    assert {r.n_chars for r in language_id.known_languages(table).collect()} == {BIG, None, BIG + 1}


def test_texts_that_many_documents_share_keep_one_row(spark, docs):
    from quarry.llm.exact_dedup import without_copies

    twice = docs.unionByName(docs).withColumn("sha", docs.lang).withColumn("row", docs.source)
    kept = without_copies(twice)
    assert kept.columns == twice.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["None", str(BIG + 1)])


def test_no_word_is_cut_in_slices(monkeypatch):
    text = "alpha beta\ngamma alpha delta\n" * 9
    whole = language_id.ngram_counts(text), quality.text_statistics(text)
    monkeypatch.setattr(language_id, "_SLICE_CHARS", 20)
    monkeypatch.setattr(quality, "_SLICE_CHARS", 20)
    assert set(language_id.ngram_counts(text)[0]) <= set(whole[0][0])
    assert (quality.text_statistics(text) == whole[1]).all()
