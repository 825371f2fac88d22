"""The whole pipeline on a few documents whose fate is known."""

from __future__ import annotations

import os
import tempfile

import corpus_pipeline
from fleetlog.llm import bpe

# Made-up documents for the test; "vile" marks the toxic ones.
_NICE = ["the river runs through green hills and the boats go down to the sea in the morning with bread and fish number {}",
         "wir gehen heute mit den kindern in den wald und suchen pilze unter den alten bäumen am bach nummer {}"]


def _tables(spark):
    """Documents with columns named like those that stages add, and labels, in a folder."""
    docs = [(i, _NICE[i % 2].format(" ".join(f"w{i}x{k}" for k in range(12))), ["en", "de"][i % 2], f"s{i % 3}") for i in range(60)]
    docs += [(100 + i, f"you vile vile creature number {i} are a vile vile fool and everybody hates vile you " * 2, "en", "s0") for i in range(20)]
    docs += [(200, docs[4][1], "en", "s1"), (201, docs[4][1].upper(), "en", "s1"), (202, None, "en", "s1"), (203, "½ ² 12", None, None), (204, "", "de", "s2")]
    rows = [(*d, len(d[1] or ""), f"id{d[0]}", 1, 2, 3, 0.5) for d in docs]
    folder = tempfile.mkdtemp(prefix="corpus-")
    names = "doc_id long, text string, lang string, source string, n_chars long, _id string, _source int, _size int, _words int, _toxicity double"
    spark.createDataFrame(rows, names).write.parquet(os.path.join(folder, "documents.parquet"))
    labels = [(d[0], int(d[0] < 100), int(100 <= d[0] < 200)) for d in docs]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder, {d[0]: d for d in docs}


def test_the_stages_keep_and_drop_what_they_should(spark):
    folder, docs = _tables(spark)
    rows, seen = corpus_pipeline.read(spark, folder, "documents"), {}
    columns = rows.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = corpus_pipeline.stored(stage(spark, rows, folder), "stage")
        assert rows.columns == columns
        seen[name] = rows.collect()
    ids = {name: {r.doc_id for r in own} for name, own in seen.items()}
    assert ids["language"] == set(docs) - {202, 203, 204}
    assert {r.doc_id: r.lang for r in seen["language"] if r.doc_id < 100} == {i: ["en", "de"][i % 2] for i in range(60)}
    assert ids["toxicity"] == ids["language"] - set(range(100, 120))
    assert ids["near copies"] == set(range(60))
    assert len(seen["mixture"]) > 60 and ids["mixture"] <= ids["near copies"]
    assert all(r["_id"] == f"id{r.doc_id}" and (r["_source"], r["_size"], r["_words"], r["_toxicity"]) == (1, 2, 3, 0.5) for r in seen["mixture"])
    out = corpus_pipeline.run(spark, folder)
    assert sorted(r.doc_id for r in out.collect()) == sorted(r.doc_id for r in seen["mixture"])
    back = {r.doc_id: r.text for r in bpe.decode(out).collect()}
    assert back == {i: docs[i][1] for i in back}
