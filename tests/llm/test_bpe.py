import hashlib
import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickmill.llm import bpe
from clickmill.llm.tokens import token_ids


def tokenizer():
    return Tokenizer.from_file(bpe.default_vocabulary())


def test_ids_and_texts_equal_the_tokenizers():
    encoder, known, chance = bpe.byte_encoder(bpe.default_vocabulary()), tokenizer(), random.Random(3)
    alphabets = ["ab \n'st1", "\U00016d40՘a Ᲊ\U0001ccf0b1!", "éñ 中文字🙂​  \t", "<|endoftext|> x", " \n\r\x1c\x85a"]
    for _ in range(3000):
        text = "".join(chance.choices(chance.choice(alphabets), k=chance.randint(0, 30)))
        text += chance.choice(["", "", "<|endoftext|>", "<|endoftext|> and more"])
        ids = known.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == ids
        assert encoder.decode(encoder.encode(text)) == known.decode(ids, skip_special_tokens=False)


def test_merges_follow_rank_and_then_place():
    chance = random.Random(4)
    for _ in range(500):
        pairs = list({(chance.randint(0, 5), chance.randint(0, 5)) for _ in range(6)})
        ranks, merged = {p: i for i, p in enumerate(pairs)}, [chance.randint(0, 5) for _ in pairs]
        ids = [chance.randint(0, 5) for _ in range(chance.randint(0, 40))]
        plain = list(ids)
        while found := [(ranks[p], i) for i, p in enumerate(zip(plain, plain[1:])) if p in ranks]:
            rank, i = min(found)
            plain[i:i + 2] = [merged[rank]]
        assert bpe.merge_pairs(ids, ranks, merged) == plain


def test_very_long_words():
    known = tokenizer()
    for text in ("\n" * 300_000 + "word", "b" + " " * 1_200_000, "xy" * 60_000):
        ids = known.encode(text, add_special_tokens=False).ids
        assert bpe.byte_encoder(bpe.default_vocabulary()).encode(text).tolist() == ids
        assert token_ids(text, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))[:-1].tolist() == ids


def test_digests_of_odd_rows(documents):
    known = tokenizer()
    texts = [(1, None), (2, ""), (3, "Some words."), (3, "Some words."), (None, "ünï 😀 " * 900)]
    expected = []
    for doc_id, text in texts:
        ids = known.encode(text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), text or "")]
        expected.append((doc_id, len(ids), *digests))
    assert sorted(map(tuple, bpe.round_trip_digests(documents(texts)).collect()), key=str) == sorted(expected, key=str)
    assert bpe.round_trip_digests(documents([])).count() == 0
    no_utf8 = bpe.byte_encoder(bpe.default_vocabulary()).first_ids[0xFF]
    bad = documents([(1, None)]).select(bpe.decode(F.array(F.lit(no_utf8))).alias("t"), bpe.decode(F.lit(None).cast("array<int>")).alias("n"))
    assert tuple(bad.first()) == ("�", "")
