import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from clickmill.llm import packing, token_matrices


def test_a_plan_uses_every_piece_once_and_wastes_little():
    for seed in range(150):
        chance = random.Random(seed)
        capacity = chance.choice([8, 20, 64, 2048])
        counts = Counter(min(capacity, 1 + int(chance.expovariate(3 / capacity))) for _ in range(chance.choice([0, 1, 5, 50, 3000])))
        plan, used = packing.plan_sequences(dict(counts), capacity), Counter()
        for kind, times in plan:
            assert times > 0 and sum(n * k for n, k in kind.items()) <= capacity
            used.update({n: k * times for n, k in kind.items()})
        assert used == counts
        if sum(counts.values()) >= 3000:
            assert sum(t for _, t in plan) <= 1.01 * sum(n * k for n, k in counts.items()) / capacity + 1


def test_packed_pieces_hold_the_tokenizers_ids(documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {1: None, 2: "", 3: "Some words.", 4: "ünï 😀 " * 900, 5: "x" * 9000, 6: "Some words.", 7: "a <|endoftext|> b"}
    frame = documents(list(texts.items()) + [(6, "Some words.")])
    rows = packing.pack_documents(frame, capacity=256).collect()
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in texts.items()}
    for i in texts:
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert sum(r.length for r in pieces) == len(ids[i]) * (2 if i == 6 else 1)
        assert all(r.length == 256 for r in pieces[1:]) or i == 6
        assert all(r.ids_crc32 == zlib.crc32(ids[i][r.start:r.start + r.length].tobytes()) for r in pieces)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 256
    assert packing.pack_documents(frame.limit(0)).count() == 0


def test_best_fit_decreasing_opens_as_many_rows_as_the_plain_search():
    for seed in range(100):
        chance = random.Random(seed)
        capacity = chance.choice([5, 8, 63, 64, 2048])
        lengths = [chance.randint(1, capacity) for _ in range(chance.choice([0, 1, 9, 300]))]
        rows, rooms = token_matrices.best_fit_decreasing(lengths, capacity), []
        for n in sorted(lengths, reverse=True):
            fitting = min((r for r in rooms if r >= n), default=None)
            if fitting is not None:
                rooms.remove(fitting)
            rooms.append((capacity if fitting is None else fitting) - n)
        assert len(rows) == len(rooms) and sorted(p for row in rows for p in row) == list(range(len(lengths)))


def test_matrices_hold_every_token_once(documents):
    texts = {1: None, 2: "", 3: "Some words.", 4: "ünï 😀 " * 900}
    rows = token_matrices.token_matrices(documents(list(texts.items())), capacity=128).collect()
    found = {}
    for r in rows:
        ids, positions = np.frombuffer(r.input_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == 128
        for doc, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens, r.cu_seqlens[1:]):
            found[doc, start] = ids[a:b]
            assert positions[a:b].tolist() == list(range(b - a))
    for i, text in texts.items():
        whole = np.concatenate([ids for (doc, _), ids in sorted(found.items()) if doc == i])
        assert whole.tolist() == token_matrices.token_ids(text, token_matrices.default_vocabulary()).tolist()
