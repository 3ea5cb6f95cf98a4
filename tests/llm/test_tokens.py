import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from quarry.llm.bpe import ChunkEncoder, content_cuts, encode_documents
from quarry.llm.encoding import read_tokenizer, tokenizer_path
from quarry.llm.packing import choose_cuts, closing_cuts, pack_documents
from quarry.llm.token_counts import PieceCounter, UnigramVocabulary, read_vocabulary, token_count

# All texts are made up for these tests.
SHARED = "Licensed to everyone, under the terms of this very licence; see the file. " * 40
TEXTS = [
    None, "", " ", "one", "One, TWO; three!?", "don't you'll 3.14 a1b2", "straße É İstanbul ǅ", "中文 текст עברית 👩‍👩‍👧",
    "a\x1cb\x1fc", "é e ́", "<|endoftext|> x", "tab\tline\nend    x", "x" * 3000, SHARED + "first",
    "Second, " + SHARED, "in the " + SHARED * 3, "\n".join(f"line {i} of many" for i in range(3000)),
]


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def spec(request):
    return read_tokenizer(tokenizer_path(name=request.param))


def plain_ids(spec: str, text: str | None) -> np.ndarray:
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4")


def documents(spark, texts=TEXTS):
    rows = [(i, t, "de", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id int, text string, lang string, token_ids string")


def test_ids_and_decoded_text(spark, spec):
    found = {r["doc_id"]: r for r in encode_documents(documents(spark), spec).collect()}
    tokenizer = Tokenizer.from_str(spec)
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = plain_ids(spec, text)
        assert bytes(found[i]["token_ids"]) == ids.tobytes(), text
        assert found[i]["decoded"] == tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def test_shared_chunks_are_encoded_once():
    encoder = ChunkEncoder(read_tokenizer(tokenizer_path()))
    passage = " ".join(f"word{i * 7919 % 1000}" for i in range(4000))
    encoder.encode(["Before " + passage])
    before = encoder.encoded
    encoder.encode(["Quite another start. " + passage])
    assert encoder.encoded - before < 6
    assert len(content_cuts(passage)) > 10


def test_packing_keeps_every_token_once(spark, spec):
    length = 256
    packed = pack_documents(documents(spark), spec, length=length).collect()
    sequences = {}
    for i, text in enumerate(TEXTS):
        ids = np.append(plain_ids(spec, text), np.uint32(2))
        pieces = sorted((r for r in packed if r["doc_id"] == i), key=lambda r: r["start"])
        assert b"".join(bytes(r["token_ids"]) for r in pieces) == ids.tobytes()
        assert [r["start"] for r in pieces] == np.cumsum([0] + [r["length"] for r in pieces[:-1]]).tolist()
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}
        for r in pieces:
            sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    padding = total = 0
    for pieces in sequences.values():
        end = 0
        for offset, n in sorted(pieces):
            assert offset == end
            end += n
        assert end <= length
        padding += 0 if end & (end - 1) == 0 else length - end
        total += end
    assert padding < 0.1 * total


def test_cuts_cost_as_little_as_the_best_of_all_choices():
    draw = np.random.default_rng(3)
    for _ in range(50):
        places = [0, *np.cumsum(draw.integers(1, 9, 12)).tolist()]
        costs = [0.0, *draw.choice([0.0, 4.0, 32.0], 12).tolist()]

        def price(cuts):
            at = [places.index(c) for c in cuts]
            return sum(10 - (b - a) + costs[i] for a, b, i in zip([0, *cuts], cuts, at))

        best = [0.0]
        for j in range(1, len(places)):
            near = [i for i in range(j) if places[j] - places[i] <= 10]
            best.append(min(best[i] + 10 - places[j] + places[i] + costs[j] for i in near))
        cuts = choose_cuts(places, costs, 10)
        assert cuts[-1] == places[-1]
        assert price(cuts) == best[-1]


def test_last_sequence_may_be_cut_into_powers_of_two():
    assert closing_cuts(96, 4096, 32.0) == [64, 96]
    assert closing_cuts(4090, 4096, 32.0) == [4090]


def test_no_documents(spark):
    spec = read_tokenizer(tokenizer_path())
    assert pack_documents(documents(spark, []), spec).collect() == []
    assert encode_documents(documents(spark, []), spec).collect() == []


def test_unigram_counts_equal_the_tokenizer(spark):
    vocabulary = read_vocabulary(tokenizer_path(name="piece_bpe_32k.model"))
    pieces = [("<unk>", 0.0), *vocabulary.pieces.items()]
    # The unknown piece must not lower the least score, on which unknown characters depend.
    tokenizer = Tokenizer(models.Unigram(pieces, unk_id=0))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace(prepend_scheme="always", split=False)]
    )
    texts = [t for t in TEXTS if not t or "\x1c" not in t]
    counts = documents(spark, texts).select("doc_id", token_count(F.col("text"), vocabulary).alias("n"))
    found = {r["doc_id"]: r["n"] for r in counts.collect()}
    assert found == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_ties_go_to_the_piece_that_starts_first():
    # "ab" + "c" and "a" + "bc" score alike, as do three single letters and "abc".
    counter = PieceCounter(UnigramVocabulary({"▁": 0.0, "a": -1.0, "b": -1.0, "c": -1.0, "ab": -2.0, "bc": -2.0, "abc": -3.0}))
    assert counter.count("abc") == 2
    assert counter.count("") == 1
    assert PieceCounter(UnigramVocabulary({})).count("abc") == 1
