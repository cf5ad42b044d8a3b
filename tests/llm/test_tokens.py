"""Token jobs against the tokenizer's own library, on small texts made up here."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest

from branchpulse.llm import bpe_codec, perfect_hash, token_counts, token_store
from branchpulse.llm.lexicon import Lexicon, compile_lexicon
from branchpulse.llm.merges import WordMerger
from branchpulse.llm.word_ids import WordEncoder, encode_texts, load_tokenizer, read_tokenizer

TEXTS = ["", None, "  \n ", "The bank's branch. THE BANK", "a<|endoftext|>b <|startoftext|>", "É ñandú, ß×x 日本 123 .,",
         "#a ##b", "q\x01 \x01", "bank\0ing rate \0 a\0. \0.", "word " * 3000, "x" * 5000, "The bank's branch. THE BANK", "e\u0301 ΟΔΥΣΣΟΣ 👍🏽"]
SCHEMA = "doc_id long, text string, n_tokens string, ids int"


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer()


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with ids that repeat or are NULL, and columns named like those that the jobs add."""
    rows = [(None if i == 3 else i // 2, text, "x", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[-2:], SCHEMA)


def library_ids(definition, text):
    return load_tokenizer(definition).encode(text or "", add_special_tokens=False).ids


def test_texts_get_the_library_ids_word_by_word(definition):
    texts = [text or "" for text in TEXTS]
    ids, lengths = encode_texts(pa.array(texts), WordEncoder(definition, capacity=20))
    want = [library_ids(definition, text) for text in texts]
    assert lengths.tolist() == [len(x) for x in want] and ids.tolist() == sum(want, [])


def test_merges_match_the_library(definition):
    words = pa.array([w for text in TEXTS if text for w in text.split()] + ["", ".", "a.,", "÷é", "Þorn.", "thisisalongerword,"])
    ids, lengths = WordMerger(definition)(words)
    want = [library_ids(definition, w) for w in words.to_pylist()]
    assert lengths.tolist() == [len(x) for x in want] and ids.tolist() == sum(want, [])


def test_lexicon_finds_its_words_only(tmp_path):
    entries = {w.encode(): [i, i + 1] for i, w in enumerate(["a", "ab", "walking", "talking", "talk", "é"])}
    (tmp_path / "words").write_bytes(compile_lexicon(entries))
    lexicon = Lexicon(str(tmp_path / "words"))
    found = lexicon.find(pa.array([*(w.decode() for w in entries), "", "walk", "talkingx", "b"]))
    assert (found[6:] == -1).all()
    for (word, ids), number in zip(entries.items(), found):
        assert lexicon.ids[lexicon.limits[number]:lexicon.limits[number + 1]].tolist() == ids, word
    (tmp_path / "none").write_bytes(compile_lexicon({}))
    assert Lexicon(str(tmp_path / "none")).find(pa.array(["a", ""])).tolist() == [-1, -1]


def test_counts(docs, definition):
    rows = token_counts.count_tokens(docs, definition).collect()
    want = [(len((r["text"] or "").encode()), len(library_ids(definition, r["text"]))) for r in docs.collect()]
    assert sorted((r["n_bytes"], r["n_tokens"]) for r in rows) == sorted(want)
    assert token_counts.count_tokens(docs.limit(0), definition).count() == 0


def test_codec_round_trip(docs, definition):
    lexicon = bpe_codec.build_lexicon(docs, definition, size=5)
    rows = bpe_codec.decode(bpe_codec.encode(docs, definition, lexicon), definition).collect()
    decode = load_tokenizer(definition).decode
    want = [library_ids(definition, r["text"]) for r in docs.collect()]
    assert sorted((r["ids"], r["decoded"]) for r in rows) == sorted((x, decode(x, skip_special_tokens=False)) for x in want)
    empty = docs.limit(0)
    assert bpe_codec.encode(empty, definition, bpe_codec.build_lexicon(empty, definition)).count() == 0


def test_stored_ids_are_found_by_key(spark, docs, definition, tmp_path):
    path, index = str(tmp_path / "shards"), str(tmp_path / "index")
    token_store.write_shards(docs, path, definition, shard_text_bytes=6000)
    token_store.write_index(spark, path, index, token_store.id_width(definition), bucket_keys=3)
    keys = spark.createDataFrame([(i, c) for i in (None, *range(8)) for c in range(5)], "doc_id long, copy long")
    places = token_store.locate(spark, index, keys)
    stored = {(r["doc_id"], r["copy"]): r["ids"] for r in token_store.read_ids(spark, path, places, 2).collect()}
    want = [(r["doc_id"], library_ids(definition, r["text"]) + [2]) for r in docs.collect()]
    order = lambda x: (x[0] is not None, x[0] or 0, x[1])
    assert sorted(((key[0], ids) for key, ids in stored.items()), key=order) == sorted(want, key=order)
    for key in ((None, 0), (3, 0), (999, 0)):
        one = token_store.read_document(spark, path, index, key[0], 2, key[1])
        assert [r["ids"] for r in one.collect()] == ([stored[key]] if key in stored else [])
        assert len(one.inputFiles()) == (key in stored)
    start = 0
    for r in sorted(places.collect(), key=lambda r: r["start"]):
        ids = stored[r["doc_id"], r["copy"]]
        assert (r["start"], r["n_tokens"]) == (start, len(ids))
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 5000)
    assert sorted(perfect_hash.number(keys, *perfect_hash.build(keys))) == list(range(len(np.unique(keys))))


def test_document_jobs_match_the_library(spark, data_root, definition):
    root = f"{data_root}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet").collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    ids = [library_ids(definition, r["text"]) for r in docs]
    coded = bpe_codec.encode_documents(spark, root).collect()
    assert sorted((r["n_tokens"], r["ids_sha256"]) for r in coded) == sorted((len(x), sha(" ".join(map(str, x)))) for x in ids)
    stored = token_store.store_documents(spark, root).collect()
    assert sorted(r["n_tokens"] for r in stored) == sorted(len(x) + 1 for x in ids)
