"""Token ids of whole texts by a byte-level BPE vocabulary, for code that runs inside Spark tasks."""

from __future__ import annotations

import base64
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

#: How the vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Spaces next to other white space, where a text can't be cut without changing its ids.
UNCUTTABLE = r"[\s\x0b\x{85}\x1c-\x1f\p{Z}] (?:[\s\x0b\x{85}\x1c-\x1f\p{Z}]|$)"
CACHED_CHUNKS = 400_000
#: Strings that the vocabulary turns into one id wherever they stand in a text.
SPECIAL = {"<|endoftext|>": 50256}


class TokenIds:
    """Encodes texts; remembers the ids of space-separated chunks, most of which repeat.

    ``ranks_path`` names a rank file (base64 token, space, id on each line).
    A special token's string inside a text gives that token's id.
    """

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids of one text as little-endian unsigned 32-bit numbers."""
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """``encode`` of every text; NULL counts as empty."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        whole = pc.match_substring_regex(texts, UNCUTTABLE)
        for token in SPECIAL:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        lists = pc.split_pattern(texts, " ")
        chunks, ends = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        coded = chunks.dictionary_encode()
        if len(self.known) > CACHED_CHUNKS:
            self.known.clear()
        values = []
        for chunk in coded.dictionary.to_pylist():
            ids = self.known.get(chunk)
            if ids is None:
                ids = self.known[chunk] = self.encode(" " + chunk)
            values.append(ids)
        joined = pa.array(values, pa.large_binary()).take(coded.indices)
        at = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
        data = memoryview(joined.buffers()[2] or b"")
        out = []
        for i, one in enumerate(whole.to_pylist()):
            first = ends[i]
            if one:
                out.append(self.encode(texts[i].as_py()))
            else:
                out.append(self.encode(chunks[first].as_py()) + bytes(data[at[first + 1] : at[ends[i + 1]]]))
        return out
