"""The whole corpus pipeline: foreign columns survive every stage, and the packed ids are the mixed texts."""

import tempfile

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from faultcast.llm.tokens import tokenizer_file
from tests.conftest import data_dir

# names that operators use for columns of their own
FOREIGN = ["score", "_id", "_bits", "_kept", "_text", "_pass", "size", "row"]


def test_documents_pass_all_stages_whole(spark, monkeypatch):
    tables = tempfile.mkdtemp(prefix="corpus-")
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    marked = docs.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in FOREIGN])
    marked.write.parquet(f"{tables}/documents.parquet")
    spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet").write.parquet(f"{tables}/labels.parquet")
    seen = []
    stored = corpus_pipeline.stored

    def watched(df, folder, name):
        seen.append(stored(df, folder, name))
        return seen[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", watched)
    packed = corpus_pipeline.run(spark, tables)
    originals = {r.doc_id: r.asDict() for r in marked.collect()}
    sizes = [marked.count()]
    for stage in seen[:-1]:
        rows = stage.collect()
        assert stage.columns == marked.columns and all(r.asDict() == originals[r.doc_id] for r in rows)
        sizes.append(len(rows))
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] > 0
    tokenizer, ids = Tokenizer.from_file(tokenizer_file()), {}
    for r in packed.orderBy("doc_id", "piece").collect():
        ids.setdefault(r.doc_id, {}).setdefault(r.start, bytes(r.ids))
    mixed = {r.doc_id: r.text for r in seen[3].collect()}
    assert set(ids) == set(mixed)
    for doc_id, pieces in ids.items():
        own = b"".join(pieces[start] for start in sorted(pieces))
        assert [int.from_bytes(own[i : i + 4], "little") for i in range(0, len(own), 4)] == [*tokenizer.encode(mixed[doc_id] or "", add_special_tokens=False).ids, 1]
