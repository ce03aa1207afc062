"""The corpus jobs' result columns against the same values worked out in Python."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from topicpulse.llm import queries


@pytest.fixture(scope="module")
def texts(spark, data_root):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text").collect()}


@pytest.mark.parametrize("job,parts,held,label", [(queries.toxicity_scores, 4, 2, "toxic"), (queries.quality_scores, 5, 0, "quality")])
def test_held_out_labels_are_not_learned(spark, data_root, sf0001, texts, tmp_path, job, parts, held, label):
    """Scores stay the same when all held-out labels are turned round, and each row is marked and judged by the fixed limits."""
    found = {r.doc_id: r for r in job(spark, sf0001).collect()}
    assert found.keys() == texts.keys()
    for doc, r in found.items():
        assert r.held_out == (zlib.crc32(str(doc).encode()) % parts == held)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    docs, labels = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("documents", "labels"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.withColumn(label, 1 - labels[label]).where(f"crc32(cast(doc_id as string)) % {parts} = {held}") \
        .unionByName(labels.where(f"crc32(cast(doc_id as string)) % {parts} <> {held}")).write.parquet(f"{tmp_path}/labels.parquet")
    again = {r.doc_id: r.score for r in job(spark, str(tmp_path)).collect()}
    assert np.allclose([again[d] for d in found], [r.score for r in found.values()], atol=0.02)


def test_token_digests(spark, sf0001, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for r in queries.token_round_trip(spark, sf0001).collect():
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_digests_of_what_repeats_leave(spark, sf0001, texts):
    """Each byte covered by 100 bytes that also start earlier goes."""
    seen, want = set(), {}
    for doc, text in sorted(texts.items()):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        want[doc] = (len(data), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in queries.repeated_passages(spark, sf0001).collect()} == want
