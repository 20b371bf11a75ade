"""The stages of the corpus pipeline, one after the other, on made-up texts."""

import numpy as np
import pytest

import corpus_pipeline
from landfall.llm.sentencepieces import PieceEncoder, model_path

WORDS = "river mill field heron light stone bridge letter garden winter market candle window harbour meadow".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents of two sources: plain ones, made-up insults, a near copy, a made-up credential and odd texts."""
    random = np.random.default_rng(8)
    plain = [" ".join(random.choice(WORDS, 60)) for _ in range(400)]
    texts = [f"{t} you stupid idiot {t[::-1]}" if i % 10 == 0 else t for i, t in enumerate(plain)]
    texts += [texts[1] + " end", "password = abcdefgh12 " + texts[2][:100], None, ""]
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 10 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_effect_on_the_last_ones_rows(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["toxicity"]) == {i for i in range(404) if i >= 400 or i % 10}
    assert set(kept["toxicity"]) - set(kept["near duplicates"]) == {400}
    assert kept["secrets"] == kept["near duplicates"] | {401: kept["secrets"][401]} and kept["secrets"][401].startswith("[secret]")
    assert kept["mixing"].items() <= kept["secrets"].items()
    with open(model_path(), "rb") as file:
        library = PieceEncoder(file.read()).library
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(kept["mixing"])
    assert all(r.token_ids == library.encode(kept["mixing"][r.doc_id] or "", add_eos=True) for r in rows)
