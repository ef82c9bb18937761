"""Input that other programs made: archives, special tokens, and tables whose columns have the operators' own names."""

import base64
import gzip
import hashlib
import json
import os

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from newsframe.llm import mixing, quality, secrets, warc


def test_ids_equal_those_of_the_vocabulary_file():
    tokenizers = pytest.importorskip("tokenizers")
    from newsframe.llm.tokens import TokenIds

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = ["<|endoftext|>", "a <|endoftext|> b", "x\n <|endoftext|>", "<|endoftext|><|endoftext|> end", "a  b\t c", "<|endoftext", "ü 漢字 's 12  "]
    expected = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    found = TokenIds(os.path.join(folder, "byte_bpe_50k.tiktoken")).encode_all(pa.array(texts))
    assert [np.frombuffer(x, np.uint32).tolist() for x in found] == [expected.encode(t, add_special_tokens=False).ids for t in texts]


def record(kind, block, **fields):
    names = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{kind}>", "Content-Length": str(len(block))} | {k.replace("_", "-"): v for k, v in fields.items()}
    return gzip.compress("WARC/1.0\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in names.items()).encode() + b"\r\n" + block + b"\r\n\r\n")


def test_archives_of_other_writers_are_read(spark, tmp_path):
    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"hello web").digest()).decode()
    http = {"Content_Type": "application/http; msgtype=response"}
    (tmp_path / "made.warc.gz").write_bytes(
        record("warcinfo", b"software: test\r\n", Content_Type="application/warc-fields")
        + record("request", b"GET / HTTP/1.1\r\n\r\n", Content_Type="application/http; msgtype=request")
        + record("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n6\r\nhello \r\n3\r\nweb\r\n0\r\n\r\n", WARC_Payload_Digest=digest, **http)
        + record("revisit", b"HTTP/1.1 200 OK\r\n\r\n", WARC_Payload_Digest=digest, WARC_Refers_To="<urn:uuid:response>", **http)
        + record("metadata", b"caf\xe9", WARC_Block_Digest="sha256:" + hashlib.sha256(b"caf\xe9").hexdigest()))
    found = warc.read_archives(spark, spark.createDataFrame([(str(tmp_path / "made.warc.gz"),)], "path string")).collect()
    sha = hashlib.sha1(b"hello web").hexdigest()
    assert [r.record_id for r in found] == [f"urn:uuid:{k}" for k in ("warcinfo", "request", "response", "revisit", "metadata")]
    assert (found[2].html, found[2].payload_bytes, found[2].payload_digest) == ("hello web", 9, sha)
    assert (found[3].html, found[3].payload_bytes, found[3].payload_digest, found[3].refers_to) == (None, None, sha, "urn:uuid:response")
    assert found[4].html == "caf�"


def test_columns_named_like_the_operators_own_stay(spark):
    own = ["scale", "rate", "stop", "size", "target", "copies", "spans", "mean0", "weight", "source_size"]
    rows = [(i, "password: abcd1234efgh " + "word " * (i % 5 + 60), "en", "ab"[i % 2], *range(len(own))) for i in range(40)]  # an invented password
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, " + ", ".join(f"{c} int" for c in own))
    assert [quality.judge_quality(docs).first()[c] for c in ("scale", "mean0")] == [0, 7]
    assert mixing.mix_sources(docs).first().rate == 1
    for stage in (corpus_pipeline.secrets, corpus_pipeline.mixing):
        done = stage(spark, docs, "")
        assert done.columns == docs.columns and {tuple(r[c] for c in own) for r in done.collect()} == {tuple(range(len(own)))}
    assert "abcd1234" not in corpus_pipeline.secrets(spark, docs, "").first().text


def test_formats_are_told_apart_by_their_ends(spark):
    common = "a1" * 15
    known = secrets.Automaton(secrets.Counter({common + "0000$": 500}))
    plain = secrets.Automaton(secrets.Counter({common + "gggg$": 500}))
    gain = lambda text: known.log_likelihood(text) - plain.log_likelihood(text)
    assert gain(common + "0000") > 0.3 > -0.3 > gain(common + "gggg")


def test_long_strings_are_learned_from_in_pieces(spark):
    docs = spark.createDataFrame([(i, f"api_key={'a1B2' * 10_000}{i:04}") for i in range(20)], "doc_id bigint, text string")  # invented keys
    known, _ = secrets.fit_formats(docs)
    assert len(known.moves) < 1000
    assert json.dumps(known.moves)  # states hold counts, not strings
