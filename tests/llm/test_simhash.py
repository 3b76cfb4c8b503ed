import random

import numpy as np
from xxhash import xxh64_intdigest

from clickmill.llm import simhash


def plain_fingerprint(text):
    words = (text or "").lower().split()
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, radius):
    group = list(range(len(values)))
    for i, x in enumerate(values):
        for j, y in enumerate(values[:i]):
            if (x ^ y).bit_count() <= radius:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    return group


def test_fingerprints_match_the_plain_rule():
    random.seed(1)
    texts = [None, "", " \n", "one", "a b c", "A b C d", *(" ".join(random.choices("abcdefg", k=n)) for n in (4, 5, 300, 1200))]
    for text in texts:
        assert simhash.fingerprint(text, 4) == plain_fingerprint(text)


def test_links_inside_groups_match_comparing_all_pairs():
    random.seed(2)
    for radius in (0, 1, 3, 4, 7):
        groups, values, want = [], [], []
        for g, size in enumerate([1, 2, 3, 64, 65, 150]):
            centre = random.getrandbits(64)
            own = [centre ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 6))) for _ in range(size)]
            want += [len(values) + first for first in plain_groups(own, radius)]
            values += own
            groups += [g] * size
        got = simhash.linked_within(np.array(groups), np.array(values, np.uint64), radius)
        assert got.tolist() == want


def test_groups_of_documents(spark, documents):
    random.seed(3)
    long_text = " ".join(random.choices("abcdefghijklmnop", k=4000))
    near = long_text.rsplit(" ", 1)[0] + " zz"
    rows = [(5, long_text), (3, near), (9, long_text.upper()), (7, None), (8, ""), (2, "other words that stand alone here"), (2, "other words that stand alone here"), (None, long_text)]
    for bucket_rows in (2, 20_000):
        found = simhash.near_duplicate_groups(documents(rows), bucket_rows=bucket_rows).collect()
        assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 3), (2, 2), (2, 2), (3, 3), (5, 3), (7, 7), (8, 7), (9, 3)]
    kept = simhash.keep_first_of_group(documents(rows))
    assert kept.columns == documents(rows).columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [2, 3, 7]
    more = [(9, "a second text under an id that another text has already"), (None, "without an id and without a copy"), (None, "without an id and without a copy")]
    assert sorted(r.doc_id or 0 for r in simhash.keep_first_of_group(documents(rows + more)).collect()) == [0, 2, 3, 7, 9]
    assert simhash.near_duplicate_groups(documents(rows).limit(0)).count() == 0
