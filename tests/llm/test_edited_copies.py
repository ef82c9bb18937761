"""Near copies by the words that two texts share in order, against a direct alignment; texts are made up for the tests."""

import random

import numpy as np
import pytest

from newsframe.llm import near_duplicates as N


def edited(words, share, rng):
    """The words with a share of them replaced, left out or followed by a new one."""
    out = []
    for w in words:
        out += [w] if rng.random() >= share else rng.choice([[f"new{rng.randrange(10**6)}"], [], [w, f"new{rng.randrange(10**6)}"]])
    return out


def test_copies_with_a_tenth_of_the_words_changed_are_joined(spark):
    rng, rows = random.Random(9), []
    for g in range(150):
        base = [f"w{rng.randrange(800)}" for _ in range(rng.randrange(80, 400))]
        rows += [(2 * g, " ".join(base)), (2 * g + 1, " ".join(edited(base, 0.09, rng)))]
    found = {r.doc_id: r.class_id for r in N.near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert sum(found[2 * g + 1] == 2 * g for g in range(150)) >= 135
    assert all(found[i] // 2 == i // 2 for i in found)


@pytest.mark.parametrize("share", [0.0, 0.03, 0.1, 0.5])
def test_alignment_is_close_to_the_longest_common_sequence(share):
    rng = random.Random(4)
    for _ in range(5):
        a = [rng.randrange(500) for _ in range(200)]
        b = [int(w[3:]) + 1000 if isinstance(w, str) else w for w in edited(a, share, rng)]
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in np.ndindex(len(a), len(b)):
            table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        common = table[-1, -1]
        a, b = np.array(a, np.uint64), np.array(b, np.uint64)
        shingles = [N.labelled_shingles(x, np.array([len(x)]), 5)[0] for x in (a, b)]
        assert N.aligned_similarity(a, b, *shingles, 5, 0.5) == pytest.approx(common / (len(a) + len(b) - common), abs=0.01 if share < 0.5 else 0.1)
