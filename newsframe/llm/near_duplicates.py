"""Near-duplicate classes by order-preserving MinHash.

A text becomes its sequence of shingles (runs of five words), each labelled
with how often it occurred before in the same text. Every sketch table picks
the few shingles with the smallest hashes and keeps them in text order, so two
texts share an entry only when they share shingles in the same order. Texts
that share an entry are compared by aligning their words: the shingles that they share in
order, inside a band as wide as the similarity allows, anchor the alignment, and what lies
between anchors is aligned word by word. A changed word thus counts once, not for
every shingle that it is in.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.llm.components import connected_components
from newsframe.llm.words import MIX, hash_words, mix, slices, split_words
from newsframe.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: With these, two texts that share 90% of their words, and so about 42% of their shingles, share a sketch entry in 95% of cases.
TABLES = 16
PICKED = 2
#: Members of a bucket that are compared with each other at a time.
BLOCK = 500


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS, tables: int = TABLES, picked: int = PICKED,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``class_id`` (smallest id of its class) and ``n_links``.

    Texts are in one class when a chain of pairs links them, each pair sharing
    at least ``similarity`` of its aligned words; equal texts always are.
    ``n_links`` counts the links found at the row's text; similar texts that
    other links had already brought into its class may be missing from it.
    NULL text counts as empty; all texts without words are one class. A text of
    fewer words than a shingle is one shingle. Rows with a NULL id keep a NULL class and link nothing.
    Other columns are ignored.

    Copies are reduced to one representative before sketching. In each bucket
    of texts with an equal sketch entry, members are first compared with one leader, which
    joins most classes. What is then left of different classes in a bucket is compared
    pair by pair, until a link is found between the two classes, so no class is missed that shares a bucket.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    digests = materialize(rows.select("id", F.unhex(F.sha2("text", 256)).alias("digest")))
    members = digests.groupBy("digest").agg(F.min("id").alias("rep"))
    reps = members.where("rep is not null")
    texts = materialize(
        rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
        .join(reps.select(F.col("rep").alias("id"), "digest"), ["id", "digest"], "left_semi")
        .dropDuplicates(["id"]).select("id", "text")
    )

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _sketch_rows(part, shingle_words, tables, picked)

    id_type = texts.schema["id"].dataType.simpleString()
    sketches = materialize(texts.mapInArrow(sketch, f"id {id_type}, keys array<bigint>, words binary"))
    entries = sketches.select("id", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    entries = materialize(entries.join(shared, "key", "left_semi"))

    words = sketches.select("id", "words")
    links = materialize(_similar(_leader_pairs(entries), words, similarity, shingle_words))
    known = materialize(connected_components(links))
    found = materialize(_links_between_classes(entries, known, words, similarity, shingle_words))
    if not found.isEmpty():
        links = materialize(links.unionByName(found).distinct())
        known = materialize(connected_components(links))
    degrees = links.select(F.explode(F.array("a", "b")).alias("rep")).groupBy("rep").agg(F.count("*").alias("n_links"))
    classes = (
        reps.join(known.select(F.col("node").alias("rep"), "component"), "rep", "left").join(degrees, "rep", "left")
        .select("digest", F.coalesce("component", "rep").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
    keyed = digests.where("id is not null").join(classes, "digest").select(F.col("id").alias(id_col), "class_id", "n_links")
    unkeyed = digests.where("id is null").select(F.col("id").alias(id_col), F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return keyed.unionByName(unkeyed)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each near-duplicate class, that with the smallest id.

    Of repeated rows with that id one stays. Rows with a NULL id all stay.
    """
    classes = near_duplicate_classes(docs, id_col, text_col)
    kept = classes.where(F.col(id_col) == F.col("class_id")).select(id_col).distinct()
    return docs.join(kept, id_col, "left_semi").dropDuplicates([id_col]).unionByName(docs.where(F.col(id_col).isNull()))


def _leader_pairs(entries: DataFrame) -> DataFrame:
    """Each bucket member with the bucket's leader. Leaders go by one order of all ids, so that the buckets of a large group have mostly the same ones."""
    leaders = entries.groupBy("key").agg(F.min_by("id", F.xxhash64("id")).alias("leader"))
    pairs = entries.join(leaders, "key").where("id <> leader")
    return pairs.select(F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b")).distinct()


def _with_classes(entries: DataFrame, known: DataFrame) -> DataFrame:
    classes = known.select(F.col("node").alias("id"), "component")
    return entries.join(classes, "id", "left").select("id", "key", F.coalesce("component", "id").alias("class"))


def _links_between_classes(entries: DataFrame, known: DataFrame, words: DataFrame, similarity: float, shingle_words: int) -> DataFrame:
    """Links between the classes that share a bucket.

    Large buckets are cut into blocks, and every two blocks are compared by a task of their
    own. Pairs with too few words in common, in whatever order, aren't aligned, nor are those of classes that
    another pair of the blocks has linked.
    """
    entries = materialize(_with_classes(entries, known))
    open_buckets = entries.groupBy("key").agg(F.count("*").alias("n"), F.min("class").alias("c0"), F.max("class").alias("c1")).where("c0 <> c1")
    blocks = F.ceil(F.col("n") / BLOCK)
    members = entries.join(open_buckets.select("key", blocks.alias("blocks")), "key").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    members = members.join(words, "id").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    members = members.select("id", "class", "words", "key", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    kind = entries.schema["id"].dataType.simpleString()

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        classes, ids = pd.factorize(rows["class"])[0], rows["id"].to_numpy()
        texts, shingles = _sequences(rows["words"], shingle_words)
        # every word with its occurrence in the text, so that counting equal ones counts what two texts share
        single = _sequences(rows["words"], 1)[1]
        sizes = np.array([len(x) for x in single])
        starts = np.cumsum(sizes) - sizes
        codes = np.unique(np.concatenate(single), return_inverse=True)[1]
        marked = np.zeros(codes.max() + 1, np.int32)
        within = rows["low"].iloc[0] == rows["high"].iloc[0]
        second = np.arange(len(rows)) if within else np.flatnonzero(rows["block"] == rows["high"])
        first = second if within else np.flatnonzero(rows["block"] == rows["low"])
        found = []
        for i in first:
            rest = second[second > i] if within else second
            rest = rest[classes[rest] != classes[i]]
            if not len(rest):
                continue
            own = codes[starts[i] : starts[i] + sizes[i]]
            marked[own] = 1
            shared = np.add.reduceat(marked[codes], starts)[rest]
            marked[own] = 0
            for j in rest[shared >= similarity / (1 + similarity) * (sizes[rest] + sizes[i]) - 1e-6]:
                if classes[i] != classes[j] and aligned_similarity(texts[i], texts[j], shingles[i], shingles[j], shingle_words, similarity) >= similarity:
                    found.append((max(ids[i], ids[j]), min(ids[i], ids[j])))
                    classes[classes == classes[j]] = classes[i]
        return pd.DataFrame(found, columns=["a", "b"])

    return members.groupBy("key", "low", "high").applyInPandas(compare, f"a {kind}, b {kind}").distinct()


def _similar(pairs: DataFrame, words: DataFrame, similarity: float, shingle_words: int) -> DataFrame:
    """The pairs whose texts reach ``similarity`` when aligned."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "words_a"):
                (a, a_shingles), (b, b_shingles) = (_sequences(part.column(c).to_pylist(), shingle_words) for c in ("words_a", "words_b"))
                near = [aligned_similarity(*pair, shingle_words, similarity) >= similarity for pair in zip(a, b, a_shingles, b_shingles, strict=True)]
                yield part.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    left = words.select(F.col("id").alias("a"), F.col("words").alias("words_a"))
    right = words.select(F.col("id").alias("b"), F.col("words").alias("words_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "words_a", "words_b")
    return both.mapInArrow(compare, pairs.select("a", "b").schema)


def _sequences(words: Sequence[bytes], shingle_words: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Hashes of the words and of the shingles of each text, from its stored word hashes."""
    hashes = np.frombuffer(b"".join(words), np.uint32).astype(np.uint64)
    ends = np.cumsum([len(w) // 4 for w in words], dtype=np.int64)
    shingles, shingle_ends = labelled_shingles(hashes, ends, shingle_words)
    return np.split(hashes, ends[:-1]), np.split(shingles, shingle_ends[:-1])


def labelled_shingles(hashes: np.ndarray, ends: np.ndarray, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's shingles in order, repeats within a text made distinct, and where each text's end.

    Takes the hashes of all words and where each text's end.
    """
    starts = np.concatenate([[0], ends[:-1]])
    sizes = np.maximum(ends - starts - shingle_words + 1, 1)
    shingle_ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    first = np.arange(shingle_ends[-1] if len(sizes) else 0) - (shingle_ends - sizes)[owner] + starts[owner]
    out = np.zeros(len(first), np.uint64)
    for k in range(shingle_words):
        at = first + k
        inside = at < ends[owner]
        out[inside] += mix(hashes[at[inside]] + np.uint64(k)) * np.uint64(2 * k + 1)
    out = mix(out)
    within = mix(out + owner.astype(np.uint64) * MIX)
    by_value = np.argsort(within, kind="stable")
    run = within[by_value]
    new = np.concatenate([[True], run[1:] != run[:-1]]) if len(run) else np.empty(0, bool)
    place = np.arange(len(run))
    occurrence = np.empty(len(run), np.uint64)
    occurrence[by_value] = place - np.maximum.accumulate(np.where(new, place, 0))
    return np.where(occurrence > 0, mix(out + occurrence * MIX), out), shingle_ends


def aligned_similarity(a: np.ndarray, b: np.ndarray, a_shingles: np.ndarray, b_shingles: np.ndarray, width: int, least: float) -> float:
    """Share of words that two texts have in common, in the same order.

    Shared shingles further from the diagonal than a pair of similarity ``least`` can
    have are left out of the alignment, as in any banded alignment.
    """
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    if not len(a):
        return 1.0
    _, at_a, at_b = np.intersect1d(a_shingles, b_shingles, assume_unique=True, return_indices=True)
    band = (1 - least) / (1 + least) * (len(a) + len(b)) + 1
    inside = np.abs(at_a - at_b) <= band
    at_a, at_b = at_a[inside], at_b[inside]
    order = np.argsort(at_a)
    at_a, at_b = at_a[order], at_b[order]
    if (np.diff(at_b) < 0).any():
        chain = _longest_rise(at_b.tolist())
        at_a, at_b = at_a[chain], at_b[chain]
    # runs of anchors that cover all words from their first to their last; between two runs the texts differ
    cuts = np.flatnonzero((np.diff(at_a - at_b) != 0) | (np.diff(at_a) > width)) + 1 if len(at_a) else []
    common, end_a, end_b = 0, 0, 0
    for run_a, run_b in zip(np.split(at_a, cuts), np.split(at_b, cuts), strict=True) if len(at_a) else ():
        start_a, start_b = int(run_a[0]), int(run_b[0])
        overlap = max(0, end_a - start_a, end_b - start_b)
        common += _matched(a[end_a:start_a], b[end_b:start_b])
        start_a, start_b = start_a + overlap, start_b + overlap
        end_a, end_b = min(len(a), int(run_a[-1]) + width), min(len(b), int(run_b[-1]) + width)
        common += max(0, min(end_a - start_a, end_b - start_b))
    common += _matched(a[end_a:], b[end_b:])
    return common / (len(a) + len(b) - common)


def _matched(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence; the bits of a whole number stand for the words of ``a``."""
    if not len(a) or not len(b):
        return 0
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    open_places = full
    for word in b.tolist():
        if hit := open_places & places.get(word, 0):
            open_places = (open_places + hit | open_places - hit) & full
    return len(a) - open_places.bit_count()


def _longest_rise(values: list[int]) -> list[int]:
    """Places of a longest rising subsequence."""
    tails: list[int] = []
    ends: list[int] = []
    before = [-1] * len(values)
    for i, x in enumerate(values):
        k = bisect.bisect_left(tails, x)
        before[i] = ends[k - 1] if k else -1
        tails[k : k + 1] = [x]
        ends[k : k + 1] = [i]
    chain = []
    i = ends[-1]
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def _sketch_rows(part: pa.RecordBatch, shingle_words: int, tables: int, picked: int) -> pa.RecordBatch:
    words, word_ends = split_words(part.column("text"))
    hashes = hash_words(words) >> np.uint64(32)
    shingles, ends = labelled_shingles(hashes, word_ends, shingle_words)
    rng = np.random.default_rng(20)
    salts = rng.integers(1, 2**63, (tables, 1), np.uint64) | np.uint64(1)
    weights = rng.integers(1, 2**63, picked, np.uint64) | np.uint64(1)
    keys = np.empty((part.num_rows, tables), np.uint64)
    for i, own in enumerate(np.split(shingles, ends[:-1])):
        values = own * salts
        values ^= values >> np.uint64(31)
        if len(own) > picked:
            chosen = np.sort(np.argpartition(values, picked - 1, axis=1)[:, :picked], axis=1)
        else:
            chosen = np.broadcast_to(np.arange(len(own)), (tables, len(own)))
        keys[i] = (own[chosen] * weights[: chosen.shape[1]]).sum(axis=1, dtype=np.uint64)
    keys = mix(keys + np.arange(tables, dtype=np.uint64) * MIX).view(np.int64)
    lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, tables, dtype=np.int32), keys.ravel())
    texts = pa.array([x.tobytes() for x in np.split(hashes.astype(np.uint32), word_ends[:-1])], pa.binary())
    return pa.RecordBatch.from_arrays([part.column("id"), lists, texts], ["id", "keys", "words"])
