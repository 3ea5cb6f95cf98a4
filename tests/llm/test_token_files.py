import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.encoding import read_tokenizer, tokenizer_path
from quarry.llm.token_files import (
    BLOCK, ByteLevelEncoder, pack_blocks, read_token_files, unpack_blocks, write_token_files,
)
from quarry.session import scratch_dir

# All texts are made up for these tests.
TEXTS = [
    None, "", " ", "  ", "one", " one  two ", "It's\n\n a\t b \n", "x\xa0 y　z  w", "naïve 中文 の 👩‍👩‍👧 word's 3.14",
    "<|endoftext|> as<|endoftext|> text", "a \xa0b  \x1c c", "end ", "x" * 9000, "many words, in a row. " * 9000,
    "\n".join(f"line {i}  of many " for i in range(3000)),
]


@pytest.fixture(params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def spec(request):
    return read_tokenizer(tokenizer_path(name=request.param))


def plain_ids(spec, text):
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_tokenizer(spec):
    encoder = ByteLevelEncoder(spec)
    assert encoder.by_piece == ('"Split"' not in spec.split('"model"')[0])
    for texts in (TEXTS, TEXTS[::-1], [""], [None, "again one two"], []):
        found = encoder.encode(pa.array(texts, pa.string()))
        ids = np.split(found.values, np.cumsum(found.lengths)[:-1]) if texts else []
        assert [i.tolist() for i in ids] == [plain_ids(spec, t) for t in texts]


@pytest.mark.parametrize("n", [1, BLOCK - 1, BLOCK, 3 * BLOCK + 5])
def test_blocks_give_back_their_ids(n):
    draw = np.random.default_rng(n)
    rare = np.where(draw.random(n) < 0.03, draw.integers(0, 1 << 32, n), draw.integers(500, 900, n))
    for ids in (rare, np.full(n, 7), draw.integers(0, 1 << 32, n), np.where(np.arange(n) % BLOCK == 3, 0xFFFFFFFF, 0)):
        blocks, starts = pack_blocks(ids.astype("<u4"))
        assert unpack_blocks(blocks, starts)[:n].tolist() == ids.tolist()
        last = len(starts) - 1
        assert unpack_blocks(blocks, starts, last)[: n - last * BLOCK].tolist() == ids[last * BLOCK :].tolist()


def test_rare_ids_dont_widen_a_block():
    ids = np.arange(BLOCK, dtype="<u4") % 16
    plain, _ = pack_blocks(ids)
    ids[[5, 500]] = 1 << 30
    blocks, _ = pack_blocks(ids)
    assert len(plain) == 7 + BLOCK // 2
    assert len(blocks) == len(plain) + 2 * 6


def test_files_hold_all_documents_in_order(spark, spec):
    rows = [(1000 - i, t, "x") for i, t in enumerate(TEXTS * 3)] + [(None, "no id", "x"), (990, "one", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, start string").repartition(5)
    path = scratch_dir(spark, "tokens")
    write_token_files(docs, spec, path)
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r["start"])
    key = lambda r: (r[0] is not None, r[0] or 0)
    assert [r["doc_id"] for r in found] == [r[0] for r in sorted(rows, key=key)]
    assert [r["start"] for r in found] == np.cumsum([0] + [r["n_tokens"] for r in found[:-1]]).tolist()
    stored = sorted((key(r), bytes(r["token_ids"])) for r in found)
    assert stored == sorted((key(r), np.array([*plain_ids(spec, r[1]), 2], "<u4").tobytes()) for r in rows)
    some = [1000, 990, 987, 5]
    one = {(r["doc_id"], r["start"], bytes(r["token_ids"])) for r in read_token_files(spark, path, some).collect()}
    assert one == {(r["doc_id"], r["start"], bytes(r["token_ids"])) for r in found if r["doc_id"] in some}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    path = scratch_dir(spark, "tokens")
    write_token_files(docs, read_tokenizer(tokenizer_path()), path)
    assert read_token_files(spark, path).select(F.count("*")).first()[0] == 0
